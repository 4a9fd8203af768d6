-- Structuring flag of each user window.
SELECT user_id, window_start, CAST(structuring AS INTEGER) AS structuring FROM ({{scored_windows}})
