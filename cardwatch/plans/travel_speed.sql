-- Implied speed of each user window.
SELECT user_id, window_start, geo_spread_km, time_span_s, speed_kmh FROM ({{scored_windows}})
