-- Last non-null sample per gauge series; equal times take the larger value (NaN largest).
SELECT metric, instance, ts, value
FROM gauge_samples
WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY metric, instance ORDER BY ts DESC, value DESC) = 1
