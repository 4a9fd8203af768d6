-- Landed, distinct and kept rows per event day.
WITH t AS (
    SELECT *, DATE '1970-01-01' + CAST(floor(timestamp_ms / 86400000.0) AS INTEGER) AS event_date
    FROM card_transactions
),
landed AS (SELECT event_date, count(*) AS n FROM t GROUP BY event_date),
dist AS (SELECT event_date, count(*) AS n FROM (SELECT DISTINCT * FROM t) GROUP BY event_date),
kept AS (
    SELECT DATE '1970-01-01' + CAST(floor(epoch(event_time) / 86400) AS INTEGER) AS event_date,
           count(*) AS n
    FROM ({{dedup_transactions}}) GROUP BY 1
)
SELECT landed.event_date, CAST(landed.n AS BIGINT) AS landed_rows,
       CAST(dist.n AS BIGINT) AS distinct_rows, CAST(kept.n AS BIGINT) AS kept_rows
FROM landed JOIN dist USING (event_date) JOIN kept USING (event_date)
