-- Event time of every landed row: epoch milliseconds floored to a whole second.
SELECT transaction_id, timestamp_ms, to_timestamp(floor(timestamp_ms / 1000.0)) AS event_time
FROM card_transactions
