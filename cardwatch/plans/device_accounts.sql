-- Accounts, payments and exact total per device fingerprint and event day.
SELECT device_fingerprint, event_date AS day, CAST(count(DISTINCT user_id) AS BIGINT) AS accounts,
       CAST(count(*) AS BIGINT) AS payments,
       CAST(sum(CAST(round(amount * 10000) AS BIGINT)) AS DOUBLE) / 10000.0 AS total_amount
FROM ({{clean_transactions}})
GROUP BY device_fingerprint, event_date
