-- Reason of every alerting window.
SELECT user_id, window_start, reason FROM ({{scored_windows}}) WHERE reason IS NOT NULL
