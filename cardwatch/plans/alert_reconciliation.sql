-- Alerts missing from, unexpected in, or different in the stored history.
WITH r AS ({{risk_alerts}}), s AS ({{ingest_alert_messages}})
SELECT coalesce(r.user_id, s.user_id) AS user_id,
       coalesce(r.window_start, s.window_start) AS window_start,
       CASE WHEN s.user_id IS NULL THEN 'missing'
            WHEN r.user_id IS NULL THEN 'unexpected' ELSE 'changed' END AS status,
       r.reason AS recomputed_reason, s.reason AS stored_reason,
       r.risk_score AS recomputed_score, s.risk_score AS stored_score
FROM r FULL OUTER JOIN s ON r.user_id = s.user_id AND r.window_start = s.window_start
WHERE s.user_id IS NULL OR r.user_id IS NULL
   OR r.reason <> s.reason OR r.transaction_count <> s.transaction_count
   OR r.distinct_devices <> s.distinct_devices
   OR abs(r.total_amount - s.total_amount) > 1e-6 * greatest(abs(r.total_amount), abs(s.total_amount))
   OR abs(r.geo_spread_km - s.geo_spread_km) > 1e-6 * greatest(abs(r.geo_spread_km), abs(s.geo_spread_km))
   OR abs(r.risk_score - s.risk_score) > 1e-6 * greatest(abs(r.risk_score), abs(s.risk_score))
