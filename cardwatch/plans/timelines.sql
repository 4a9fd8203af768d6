-- Dashboard series: latest rows per merchant and user in ascending time order.
WITH m AS ({{merchant_stats}}), u AS ({{user_risk_history}})
SELECT 'merchant_amount' AS series, merchant_id AS entity_id, hour AS ts, total_amount AS value,
       CAST(row_number() OVER (PARTITION BY merchant_id ORDER BY hour) AS INTEGER) AS position
FROM m
UNION ALL
SELECT 'user_risk', user_id, calculated_at, risk_score,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY calculated_at, window_start) AS INTEGER)
FROM u
