-- Hourly merchant totals of the clean transactions.
SELECT merchant_id, to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS hour,
       CAST(sum(CAST(round(amount * 10000) AS BIGINT)) AS DOUBLE) / 10000.0 AS total_amount,
       CAST(count(*) AS BIGINT) AS transaction_count
FROM ({{clean_transactions}})
GROUP BY 1, 2
