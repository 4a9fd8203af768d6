-- Merchant hours whose stored and recomputed totals differ.
WITH r AS ({{merchant_hourly_rollup}}), s AS ({{merge_hourly_partials}})
SELECT coalesce(r.merchant_id, s.merchant_id) AS merchant_id, coalesce(r.hour, s.hour) AS hour,
       CASE WHEN s.merchant_id IS NULL THEN 'missing'
            WHEN r.merchant_id IS NULL THEN 'unexpected' ELSE 'changed' END AS status,
       r.total_amount AS recomputed_total, s.total_amount AS stored_total,
       r.transaction_count AS recomputed_count, s.transaction_count AS stored_count
FROM r FULL OUTER JOIN s ON r.merchant_id = s.merchant_id AND r.hour = s.hour
WHERE s.merchant_id IS NULL OR r.merchant_id IS NULL
   OR r.transaction_count <> s.transaction_count
   OR abs(r.total_amount - s.total_amount) > 0.005
