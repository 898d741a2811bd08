-- Distinct usable points outside the settings box.
WITH t AS (SELECT 'R' AS side, id, lon, lat FROM track_points UNION ALL SELECT 'S', id, lon, lat FROM landmark_points),
u AS (SELECT * FROM t WHERE id IS NOT NULL AND isfinite(lon) AND isfinite(lat))
SELECT DISTINCT side, id, lon, lat FROM u WHERE NOT (lon BETWEEN (SELECT min(min_lon) FROM run_settings) AND (SELECT max(max_lon) FROM run_settings) AND lat BETWEEN (SELECT min(min_lat) FROM run_settings) AND (SELECT max(max_lat) FROM run_settings))
