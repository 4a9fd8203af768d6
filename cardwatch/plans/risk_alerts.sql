-- Alerts: scored windows where at least one trigger holds.
SELECT user_id, window_start, window_end, total_amount, transaction_count, distinct_devices,
       geo_spread_km, risk_score, reason
FROM ({{scored_windows}})
WHERE reason IS NOT NULL
