-- Hourly requests and error share per path.
WITH r AS (
    SELECT path, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour,
           TRY_CAST(status AS INTEGER) AS code
    FROM api_requests
)
SELECT path, hour, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE code BETWEEN 400 AND 499) AS BIGINT) AS client_errors,
       CAST(count(*) FILTER (WHERE code BETWEEN 500 AND 599) AS BIGINT) AS server_errors,
       (count(*) FILTER (WHERE code BETWEEN 400 AND 599)) / CAST(count(*) AS DOUBLE) AS error_ratio
FROM r GROUP BY path, hour
