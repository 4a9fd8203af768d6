-- Landed rows flagged by whether user_id and merchant_id are well-formed ids.
SELECT transaction_id, user_id, amount, currency, merchant_id, location, latitude, longitude,
       device_fingerprint, timestamp_ms, ingest_seq, ingested_at, bad_column IS NULL AS valid,
       bad_column
FROM (
    SELECT *,
           CASE WHEN NOT coalesce(regexp_full_match(user_id, '[A-Za-z0-9_-]{1,80}'), false)
                THEN 'user_id'
                WHEN NOT coalesce(regexp_full_match(merchant_id, '[A-Za-z0-9_-]{1,80}'), false)
                THEN 'merchant_id' END AS bad_column
    FROM card_transactions
)
