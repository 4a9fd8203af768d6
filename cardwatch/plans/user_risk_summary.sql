-- Per-user alert profile; the top reason breaks count ties by rule precedence.
WITH a AS ({{risk_alerts}}),
per_reason AS (
    SELECT user_id, reason, count(*) AS n,
           list_position(['impossible_travel', 'structuring_burst', 'device_fanout',
                          'high_amount_and_velocity', 'high_amount',
                          'high_transaction_velocity'], reason) AS precedence
    FROM a GROUP BY user_id, reason
),
top AS (
    SELECT user_id, reason AS top_reason FROM per_reason
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, precedence) = 1
)
SELECT a.user_id, CAST(count(*) AS BIGINT) AS alerts, min(window_start) AS first_window_start,
       max(window_start) AS last_window_start, max(risk_score) AS max_score,
       any_value(top.top_reason) AS top_reason
FROM a JOIN top USING (user_id)
GROUP BY a.user_id
