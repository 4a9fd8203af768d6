-- Hourly lateness of landed rows against the 10-minute watermark.
WITH r AS (
    SELECT to_timestamp(floor(epoch(ingested_at) / 3600) * 3600) AS ingest_hour,
           CAST(floor(epoch_us(ingested_at) / 1000) AS BIGINT) - timestamp_ms AS late
    FROM card_transactions
)
SELECT ingest_hour, CAST(count(*) AS BIGINT) AS landed_rows,
       CAST(count(*) FILTER (WHERE late > 600000) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE late > 86400000) AS BIGINT) AS very_late_rows,
       max(late) AS max_lateness_ms
FROM r GROUP BY ingest_hour
