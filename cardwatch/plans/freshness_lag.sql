-- Latest clean event time and its lag behind 2026-03-09 00:00:00 UTC.
SELECT max(event_time) AS latest_event_time,
       CAST(epoch_ms(TIMESTAMP '2026-03-09 00:00:00') - epoch_ms(max(event_time)) AS BIGINT) AS lag_ms
FROM ({{clean_transactions}})
