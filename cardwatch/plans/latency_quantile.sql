-- Histogram-estimated p95 latency per path over the trailing five minutes, every minute.
WITH r AS (
    SELECT path, duration_s, CAST(ceil(epoch_us(ts) / 60000000.0) AS BIGINT) * 60 AS first_t
    FROM api_requests WHERE duration_s IS NOT NULL
),
x AS (
    SELECT path, duration_s, first_t + 60 * k AS t FROM r, range(0, 5) AS s(k)
),
w AS (
    SELECT t, path, count(*) AS n,
           [count(*) FILTER (WHERE duration_s <= 0.005), count(*) FILTER (WHERE duration_s <= 0.01),
            count(*) FILTER (WHERE duration_s <= 0.025), count(*) FILTER (WHERE duration_s <= 0.05),
            count(*) FILTER (WHERE duration_s <= 0.075), count(*) FILTER (WHERE duration_s <= 0.1),
            count(*) FILTER (WHERE duration_s <= 0.25), count(*) FILTER (WHERE duration_s <= 0.5),
            count(*) FILTER (WHERE duration_s <= 0.75), count(*) FILTER (WHERE duration_s <= 1.0),
            count(*) FILTER (WHERE duration_s <= 2.5), count(*) FILTER (WHERE duration_s <= 5.0),
            count(*) FILTER (WHERE duration_s <= 7.5), count(*) FILTER (WHERE duration_s <= 10.0),
            count(*)] AS cum
    FROM x
    WHERE t BETWEEN epoch(TIMESTAMP '2026-03-02 00:00:00') AND epoch(TIMESTAMP '2026-03-09 00:00:00')
    GROUP BY t, path
),
b AS (
    SELECT *, 0.95 * n AS rnk,
           [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0,
            'inf'::DOUBLE] AS bounds
    FROM w
),
i AS (SELECT *, list_position(list_transform(cum, lambda c: c >= rnk), true) AS idx FROM b)
SELECT to_timestamp(t) AS ts, path,
       CASE WHEN idx = 15 THEN 10.0
            ELSE (CASE WHEN idx = 1 THEN 0.0 ELSE bounds[idx - 1] END)
                 + (bounds[idx] - CASE WHEN idx = 1 THEN 0.0 ELSE bounds[idx - 1] END)
                   * (rnk - CASE WHEN idx = 1 THEN 0 ELSE cum[idx - 1] END)
                   / (cum[idx] - CASE WHEN idx = 1 THEN 0 ELSE cum[idx - 1] END)
       END AS p95_s
FROM i
