-- Clean rows of the 60 minutes before 2026-03-09 00:00:00 UTC, with no upper bound.
SELECT user_id, merchant_id, amount, currency, location, latitude, longitude, event_time
FROM ({{clean_transactions}})
WHERE epoch(event_time) >= epoch(TIMESTAMP '2026-03-09 00:00:00') - 3600
