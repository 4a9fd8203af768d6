-- Merged partial rollups; a replayed batch's repeated row counts once.
SELECT merchant_id, hour,
       CAST(sum(CAST(round(total_amount * 10000) AS BIGINT)) AS DOUBLE) / 10000.0 AS total_amount,
       CAST(sum(transaction_count) AS BIGINT) AS transaction_count
FROM (SELECT DISTINCT ON (batch_id, merchant_id, hour) * FROM merchant_hour_partials)
GROUP BY merchant_id, hour
