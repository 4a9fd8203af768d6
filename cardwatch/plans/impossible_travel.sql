-- Windows flagged when the implied speed is at least 1000 km/h.
SELECT user_id, window_start, speed_kmh, speed_kmh >= 1000.0 AS impossible_travel
FROM ({{scored_windows}})
