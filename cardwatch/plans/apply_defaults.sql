-- Landed rows with USD for a null currency and 0.0 for null coordinates.
SELECT transaction_id, user_id, amount, coalesce(currency, 'USD') AS currency, merchant_id,
       location, coalesce(latitude, 0.0) AS latitude, coalesce(longitude, 0.0) AS longitude,
       device_fingerprint, timestamp_ms, ingest_seq, ingested_at
FROM card_transactions
