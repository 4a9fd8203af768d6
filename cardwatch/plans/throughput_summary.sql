-- Live summary at 2026-03-09 00:00:00 UTC.
SELECT (SELECT CAST(count(*) AS BIGINT) FROM ({{clean_transactions}})) AS transactions_total,
       (SELECT CAST(count(*) AS BIGINT) FROM ({{clean_transactions}})
        WHERE epoch(event_time) >= epoch(TIMESTAMP '2026-03-09 00:00:00') - 60)
           AS transactions_last_minute,
       (SELECT CAST(count(*) AS BIGINT) FROM ({{ingest_alert_messages}})
        WHERE epoch(calculated_at) >= epoch(TIMESTAMP '2026-03-09 00:00:00') - 3600)
           AS anomalies_last_hour,
       (SELECT strftime(make_timestamp(CAST(epoch_us(max(event_time)) AS BIGINT)),
                        '%Y-%m-%d %H:%M:%S') FROM ({{clean_transactions}})) AS latest_event_time
