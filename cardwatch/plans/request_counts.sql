-- Requests per method, path and status.
SELECT method, path, status, CAST(count(*) AS BIGINT) AS requests
FROM api_requests GROUP BY 1, 2, 3
