-- Incidents with what the account's payments during them add up to.
SELECT i.user_id, incident_start, incident_end, any_value(alerts) AS alerts,
       any_value(top_risk_score) AS top_risk_score, any_value(i.reason) AS reason, count(*) AS payments,
       sum(CAST(round(amount * 10000) AS HUGEINT)) / 10000.0 AS total_amount,
       count(DISTINCT merchant_id) AS merchants, count(DISTINCT device_fingerprint) AS devices
FROM ({{incidents}}) i JOIN ({{clean_transactions}}) t
  ON t.user_id = i.user_id AND t.event_time >= i.incident_start AND t.event_time < i.incident_end
GROUP BY i.user_id, incident_start, incident_end
