-- Cumulative latency buckets per method and path.
WITH b(le) AS (
    VALUES (0.005::DOUBLE), (0.01), (0.025), (0.05), (0.075), (0.1), (0.25), (0.5), (0.75),
           (1.0), (2.5), (5.0), (7.5), (10.0), ('inf'::DOUBLE)
),
r AS (SELECT * FROM api_requests WHERE duration_s IS NOT NULL),
tot AS (SELECT method, path, sum(duration_s) AS s, count(*) AS n FROM r GROUP BY 1, 2)
SELECT tot.method, tot.path, b.le,
       CAST((SELECT count(*) FROM r WHERE r.method = tot.method AND r.path = tot.path
             AND (r.duration_s <= b.le OR b.le = 'inf'::DOUBLE)) AS BIGINT) AS bucket_count,
       tot.s AS duration_sum, CAST(tot.n AS BIGINT) AS duration_count
FROM tot, b
