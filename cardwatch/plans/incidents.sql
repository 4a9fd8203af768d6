-- Runs of one account's alert windows that overlap or touch.
WITH marked AS (
    SELECT *, CASE WHEN window_start <= max(window_end) OVER (
                  PARTITION BY user_id ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              THEN 0 ELSE 1 END AS opens
    FROM ({{risk_alerts}})
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY window_start) AS run,
           list_position(['impossible_travel', 'structuring_burst', 'device_fanout', 'high_amount_and_velocity',
                          'high_amount', 'high_transaction_velocity'], reason) AS place
    FROM marked
)
SELECT user_id, min(window_start) AS incident_start, max(window_end) AS incident_end, count(*) AS alerts,
       max(risk_score) AS top_risk_score, arg_min(reason, place) AS reason
FROM numbered GROUP BY user_id, run
