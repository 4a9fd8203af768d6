-- Windows using at least 3 distinct devices.
SELECT user_id, window_start, distinct_devices, distinct_devices >= 3 AS device_fanout
FROM ({{scored_windows}})
