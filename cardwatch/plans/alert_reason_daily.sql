-- Daily alert mix by reason.
SELECT DATE '1970-01-01' + CAST(floor(epoch(window_start) / 86400) AS INTEGER) AS day, reason,
       CAST(count(*) AS BIGINT) AS alerts, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       avg(risk_score) AS avg_score, max(risk_score) AS max_score
FROM ({{risk_alerts}})
GROUP BY 1, 2
