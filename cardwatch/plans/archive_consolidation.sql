-- Of the exports that hold copies of a payment, the rows of the one with most copies (then fewest
-- absent currencies, then the latest) stay.
WITH keyed AS (
    SELECT *, amount + 0.0 AS a, latitude + 0.0 AS y, longitude + 0.0 AS x FROM archive_rows
), exports AS (
    SELECT user_id, merchant_id, event_time, a, y, x, exported_at, export_file, count(*) AS n,
           count(*) FILTER (currency IS NULL) AS absent
    FROM keyed GROUP BY user_id, merchant_id, event_time, a, y, x, exported_at, export_file
), chosen AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, merchant_id, event_time, a, y, x) AS exports
    FROM exports
    QUALIFY row_number() OVER (PARTITION BY user_id, merchant_id, event_time, a, y, x
                               ORDER BY n DESC, absent, exported_at DESC, export_file DESC) = 1
)
SELECT k.user_id, k.merchant_id, k.amount, k.currency, k.location, k.latitude, k.longitude, k.event_time, c.exports
FROM keyed k JOIN chosen c USING (user_id, merchant_id, event_time, a, y, x, exported_at, export_file)
