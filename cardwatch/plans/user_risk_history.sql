-- Each user's 20 latest stored alerts, newest first.
SELECT user_id, window_start, window_end, total_amount, transaction_count, distinct_devices,
       geo_spread_km, risk_score, reason, calculated_at,
       CAST(row_number() OVER (PARTITION BY user_id
                               ORDER BY calculated_at DESC, window_start DESC) AS INTEGER) AS rank
FROM ({{ingest_alert_messages}})
QUALIFY rank <= 20
