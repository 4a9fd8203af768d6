-- Requests per second over the trailing minute, per minute instant, path and status.
WITH r AS (
    SELECT path, status, CAST(ceil(epoch_us(ts) / 60000000.0) AS BIGINT) * 60 AS t FROM api_requests
)
SELECT to_timestamp(t) AS ts, path, status, count(*) / 60.0 AS rate
FROM r
WHERE t BETWEEN epoch(TIMESTAMP '2026-03-02 00:00:00') AND epoch(TIMESTAMP '2026-03-09 00:00:00')
GROUP BY t, path, status
