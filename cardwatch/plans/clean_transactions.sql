-- Clean transactions: rows passing the checks, with defaults, event time and
-- day, keeping the latest landed copy per (user_id, event_time, transaction_id).
SELECT transaction_id, user_id, amount, currency, merchant_id, location, latitude, longitude,
       device_fingerprint, timestamp_ms, event_time, event_date
FROM (
    SELECT transaction_id, user_id, amount, coalesce(currency, 'USD') AS currency, merchant_id,
           location, coalesce(latitude, 0.0) AS latitude, coalesce(longitude, 0.0) AS longitude,
           device_fingerprint, timestamp_ms,
           to_timestamp(floor(timestamp_ms / 1000.0)) AS event_time,
           DATE '1970-01-01' + CAST(floor(timestamp_ms / 86400000.0) AS INTEGER) AS event_date,
           ingested_at, ingest_seq
    FROM card_transactions
    WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL AND merchant_id IS NOT NULL
      AND location IS NOT NULL AND device_fingerprint IS NOT NULL AND amount IS NOT NULL
      AND timestamp_ms IS NOT NULL AND NOT isnan(amount) AND NOT isinf(amount)
      AND regexp_full_match(user_id, '[A-Za-z0-9_-]{1,80}')
      AND regexp_full_match(merchant_id, '[A-Za-z0-9_-]{1,80}')
)
QUALIFY row_number() OVER (PARTITION BY user_id, event_time, transaction_id
                           ORDER BY ingested_at DESC, ingest_seq DESC) = 1
