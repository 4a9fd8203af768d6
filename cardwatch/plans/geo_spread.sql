-- Bounding-box diagonal of each user window in km.
SELECT user_id, window_start, geo_spread_km FROM ({{scored_windows}})
