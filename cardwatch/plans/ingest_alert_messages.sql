-- Alert history: accepted messages, earliest received copy per (user_id, window_start).
SELECT user_id, window_start, window_end, total_amount, transaction_count, distinct_devices,
       geo_spread_km, risk_score, reason, received_at AS calculated_at,
       DATE '1970-01-01' + CAST(floor(epoch(window_start) / 86400) AS INTEGER) AS window_date
FROM ({{parse_alerts}})
WHERE error IS NULL
QUALIFY row_number() OVER (PARTITION BY user_id, window_start
                           ORDER BY received_at, kafka_partition, kafka_offset) = 1
