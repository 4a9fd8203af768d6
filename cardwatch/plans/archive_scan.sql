-- Every archived row with its export file.
SELECT export_file, user_id, merchant_id, CAST(amount AS DOUBLE) AS amount, currency, location,
       CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude, event_time
FROM archive_rows
