-- Distinct usable (side, id, lon, lat).
WITH t AS (SELECT 'R' AS side, id, lon, lat FROM track_points UNION ALL SELECT 'S', id, lon, lat FROM landmark_points),
u AS (SELECT * FROM t WHERE id IS NOT NULL AND isfinite(lon) AND isfinite(lat))
SELECT DISTINCT side, id, lon, lat FROM u
