-- The three throughput gauges every 10 seconds over the data week. Tick i is
-- 2026-03-02 00:00:00 + 10 i s; a row at time e first counts at the first tick after e.
WITH base AS (SELECT epoch(TIMESTAMP '2026-03-02 00:00:00') AS t0),
ticks AS (SELECT i FROM range(-360, 60481) AS r(i)),
tx AS (
    SELECT greatest(CAST(floor((epoch_us(event_time) / 1e6 - t0) / 10) AS BIGINT) + 1, -360) AS i,
           count(*) AS n
    FROM ({{clean_transactions}}), base GROUP BY 1
),
al AS (
    SELECT greatest(CAST(floor((epoch_us(calculated_at) / 1e6 - t0) / 10) AS BIGINT) + 1, -360) AS i,
           count(*) AS n
    FROM ({{ingest_alert_messages}}), base GROUP BY 1
),
cum AS (
    SELECT ticks.i,
           sum(coalesce(tx.n, 0)) OVER (ORDER BY ticks.i ROWS UNBOUNDED PRECEDING) AS tx_before,
           sum(coalesce(al.n, 0)) OVER (ORDER BY ticks.i ROWS UNBOUNDED PRECEDING) AS al_before
    FROM ticks LEFT JOIN tx USING (i) LEFT JOIN al USING (i)
)
SELECT to_timestamp(base.t0 + 10 * c.i) AS tick,
       CAST(c.tx_before AS BIGINT) AS transactions_total,
       CAST(c.tx_before - m.tx_before AS BIGINT) AS transactions_last_minute,
       CAST(c.al_before - h.al_before AS BIGINT) AS anomalies_last_hour
FROM cum c JOIN cum m ON m.i = c.i - 6 JOIN cum h ON h.i = c.i - 360, base
WHERE c.i >= 0
