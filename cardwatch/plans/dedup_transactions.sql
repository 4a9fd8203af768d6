-- Latest landed copy per (user_id, event second, transaction_id), no validation.
SELECT transaction_id, user_id, amount, currency, merchant_id, location, latitude, longitude,
       device_fingerprint, timestamp_ms, ingest_seq, ingested_at, event_time
FROM (SELECT *, to_timestamp(floor(timestamp_ms / 1000.0)) AS event_time FROM card_transactions)
QUALIFY row_number() OVER (PARTITION BY user_id, event_time, transaction_id
                           ORDER BY ingested_at DESC, ingest_seq DESC) = 1
