-- Windows where at least one trigger holds, with their features.
SELECT user_id, window_start, window_end, total_amount, transaction_count, distinct_devices,
       max_amount, geo_spread_km, speed_kmh, CAST(structuring AS INTEGER) AS structuring
FROM ({{scored_windows}})
WHERE reason IS NOT NULL
