-- Payments per merchant and day, and those that lie in some alert window of their account.
WITH alerts AS MATERIALIZED ({{risk_alerts}}),
flagged AS (
    SELECT *, EXISTS (SELECT 1 FROM alerts a WHERE a.user_id = t.user_id AND a.window_start <= t.event_time
                      AND t.event_time < a.window_end) AS hit
    FROM ({{clean_transactions}}) t
)
SELECT merchant_id, event_date, count(*) AS payments,
       sum(CAST(round(amount * 10000) AS HUGEINT)) / 10000.0 AS total_amount,
       count(*) FILTER (hit) AS flagged_payments,
       coalesce(sum(CAST(round(amount * 10000) AS HUGEINT)) FILTER (hit), 0) / 10000.0 AS flagged_amount,
       count(DISTINCT user_id) FILTER (hit) AS flagged_users,
       count(*) FILTER (hit) / count(*) AS flagged_share
FROM flagged GROUP BY merchant_id, event_date
