-- History rows stamped at or after one hour before 2026-03-09 00:00:00 UTC.
SELECT * FROM ({{ingest_alert_messages}})
WHERE epoch(calculated_at) >= epoch(TIMESTAMP '2026-03-09 00:00:00') - 3600
