-- Usable rows, distinct ids and bounds per side.
WITH t AS (SELECT 'R' AS side, id, lon, lat FROM track_points UNION ALL SELECT 'S', id, lon, lat FROM landmark_points),
u AS (SELECT * FROM t WHERE id IS NOT NULL AND isfinite(lon) AND isfinite(lat))
SELECT sd.side, count(u.id) AS rows, count(DISTINCT u.id) AS ids, min(u.lon) AS min_lon, max(u.lon) AS max_lon, min(u.lat) AS min_lat, max(u.lat) AS max_lat FROM (VALUES ('R'), ('S')) sd(side) LEFT JOIN u ON u.side = sd.side GROUP BY sd.side
