-- Payments and alert history of every account found in either.
WITH paid AS (
    SELECT user_id, count(*) AS payments, sum(CAST(round(amount * 10000) AS HUGEINT)) / 10000.0 AS total_amount,
           count(DISTINCT merchant_id) AS merchants, count(DISTINCT device_fingerprint) AS devices,
           min(event_time) AS first_payment, max(event_time) AS last_payment
    FROM ({{clean_transactions}}) GROUP BY user_id
), alerted AS (
    SELECT user_id, count(*) AS alerts, max(risk_score) AS top_risk_score, max(window_start) AS last_alert_start,
           arg_max(reason, window_start) AS last_reason
    FROM ({{ingest_alert_messages}}) GROUP BY user_id
)
SELECT user_id, coalesce(payments, 0) AS payments, coalesce(total_amount, 0) AS total_amount,
       coalesce(merchants, 0) AS merchants, coalesce(devices, 0) AS devices, first_payment, last_payment,
       coalesce(alerts, 0) AS alerts, top_risk_score, last_alert_start, last_reason
FROM paid FULL JOIN alerted USING (user_id)
