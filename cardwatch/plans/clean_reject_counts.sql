-- Landed rows rejected by the clean step, per event day and first failed check.
WITH r AS (
    SELECT DATE '1970-01-01' + CAST(floor(timestamp_ms / 86400000.0) AS INTEGER) AS event_date,
           CASE WHEN transaction_id IS NULL THEN 'null_transaction_id'
                WHEN user_id IS NULL THEN 'null_user_id'
                WHEN merchant_id IS NULL THEN 'null_merchant_id'
                WHEN location IS NULL THEN 'null_location'
                WHEN device_fingerprint IS NULL THEN 'null_device_fingerprint'
                WHEN amount IS NULL THEN 'null_amount'
                WHEN timestamp_ms IS NULL THEN 'null_timestamp_ms'
                WHEN isnan(amount) OR isinf(amount) THEN 'non_finite_amount'
                WHEN NOT regexp_full_match(user_id, '[A-Za-z0-9_-]{1,80}') THEN 'bad_user_id'
                WHEN NOT regexp_full_match(merchant_id, '[A-Za-z0-9_-]{1,80}') THEN 'bad_merchant_id'
           END AS reason
    FROM card_transactions
)
SELECT event_date, reason, CAST(count(*) AS BIGINT) AS rows
FROM r WHERE reason IS NOT NULL
GROUP BY event_date, reason
