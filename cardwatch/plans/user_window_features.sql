-- Per (user, 10-minute window sliding by 1 minute) features of clean transactions.
WITH clean AS ({{clean_transactions}}),
ev AS (
    SELECT user_id, CAST(epoch(event_time) AS BIGINT) AS s, amount, latitude, longitude,
           device_fingerprint
    FROM clean
),
win AS (
    SELECT ev.*, CAST(floor(s / 60.0) AS BIGINT) * 60 - k * 60 AS ws
    FROM ev, range(0, 10) AS t(k)
)
SELECT user_id,
       to_timestamp(ws) AS window_start,
       to_timestamp(ws + 600) AS window_end,
       CAST(sum(CAST(round(amount * 10000) AS BIGINT)) AS DOUBLE) / 10000.0 AS total_amount,
       CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(count(DISTINCT device_fingerprint) AS BIGINT) AS distinct_devices,
       max(amount) AS max_amount,
       max(latitude) - min(latitude) AS lat_spread,
       max(longitude) - min(longitude) AS lon_spread,
       CAST(max(s) - min(s) AS BIGINT) AS time_span_s
FROM win
GROUP BY user_id, ws
