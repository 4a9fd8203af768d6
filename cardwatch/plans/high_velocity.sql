-- Windows with at least 5 transactions.
SELECT user_id, window_start, transaction_count, transaction_count >= 5 AS high_velocity
FROM ({{scored_windows}})
