-- Window features with spread, speed, structuring, score and reason (default thresholds).
WITH f AS ({{user_window_features}}),
g AS (
    SELECT *, 111.0 * sqrt(lat_spread * lat_spread + lon_spread * lon_spread) AS geo_spread_km
    FROM f
),
s AS (
    SELECT *,
           CASE WHEN time_span_s > 0 THEN geo_spread_km * 3600.0 / CAST(time_span_s AS DOUBLE)
                WHEN geo_spread_km > 10.0 THEN 9999.0 ELSE 0.0 END AS speed_kmh,
           CASE WHEN transaction_count >= 3 AND total_amount >= 9000.0 AND max_amount < 10000.0
                THEN 1 ELSE 0 END AS structuring
    FROM g
)
SELECT *,
       least(100.0, 30.0 * total_amount / 8000.0 + 15.0 * transaction_count / 5.0
                    + 15.0 * distinct_devices / 3.0 + 80.0 * structuring
                    + 80.0 * speed_kmh / 1000.0) AS risk_score,
       CASE WHEN speed_kmh >= 1000.0 THEN 'impossible_travel'
            WHEN structuring = 1 THEN 'structuring_burst'
            WHEN distinct_devices >= 3 THEN 'device_fanout'
            WHEN total_amount >= 8000.0 AND transaction_count >= 5 THEN 'high_amount_and_velocity'
            WHEN total_amount >= 8000.0 THEN 'high_amount'
            WHEN transaction_count >= 5 THEN 'high_transaction_velocity'
       END AS reason
FROM s
