-- Alert windows and users per reason for every threshold setting of the grid.
WITH s AS ({{scored_windows}}),
grid AS (
    SELECT a, n, k FROM (VALUES (6000.0), (8000.0), (10000.0)) AS ga(a),
                        (VALUES (4), (5), (6)) AS gn(n), (VALUES (2), (3), (4)) AS gk(k)
),
labels(reason) AS (
    VALUES ('impossible_travel'), ('structuring_burst'), ('device_fanout'),
           ('high_amount_and_velocity'), ('high_amount'), ('high_transaction_velocity'), ('any')
),
coded AS (
    SELECT grid.a, grid.n, grid.k, s.user_id,
           CASE WHEN s.speed_kmh >= 1000.0 THEN 'impossible_travel'
                WHEN s.structuring = 1 THEN 'structuring_burst'
                WHEN s.distinct_devices >= grid.k THEN 'device_fanout'
                WHEN s.total_amount >= grid.a AND s.transaction_count >= grid.n
                THEN 'high_amount_and_velocity'
                WHEN s.total_amount >= grid.a THEN 'high_amount'
                WHEN s.transaction_count >= grid.n THEN 'high_transaction_velocity' END AS reason
    FROM s, grid
),
hits AS (
    SELECT a, n, k, reason, user_id FROM coded WHERE reason IS NOT NULL
    UNION ALL
    SELECT a, n, k, 'any', user_id FROM coded WHERE reason IS NOT NULL
)
SELECT CAST(grid.a AS DOUBLE) AS amount_threshold, CAST(grid.n AS INTEGER) AS count_threshold,
       CAST(grid.k AS INTEGER) AS device_threshold, labels.reason,
       CAST(count(hits.user_id) AS BIGINT) AS windows,
       CAST(count(DISTINCT hits.user_id) AS BIGINT) AS users
FROM grid CROSS JOIN labels
LEFT JOIN hits ON hits.a = grid.a AND hits.n = grid.n AND hits.k = grid.k
               AND hits.reason = labels.reason
GROUP BY grid.a, grid.n, grid.k, labels.reason
