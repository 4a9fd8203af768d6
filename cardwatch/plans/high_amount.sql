-- Windows whose exact amount total reaches 8000.
SELECT user_id, window_start, total_amount, total_amount >= 8000.0 AS high_amount
FROM ({{scored_windows}})
