-- Hourly delay from window end to arrival in the history.
WITH h AS (
    SELECT to_timestamp(floor(epoch(calculated_at) / 3600) * 3600) AS hour,
           (epoch_us(calculated_at) - epoch_us(window_end)) / 1e6 AS d
    FROM ({{ingest_alert_messages}})
)
SELECT hour, CAST(count(*) AS BIGINT) AS alerts, avg(d) AS avg_delay_s, max(d) AS max_delay_s,
       min(d) AS min_delay_s
FROM h GROUP BY hour
