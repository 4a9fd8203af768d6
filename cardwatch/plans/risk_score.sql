-- Risk score of every user window.
SELECT user_id, window_start, risk_score FROM ({{scored_windows}})
