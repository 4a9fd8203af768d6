-- Each merchant's 24 latest merged hours, newest first.
SELECT merchant_id, hour, total_amount, transaction_count,
       CAST(row_number() OVER (PARTITION BY merchant_id ORDER BY hour DESC) AS INTEGER) AS rank
FROM ({{merge_hourly_partials}})
QUALIFY rank <= 24
