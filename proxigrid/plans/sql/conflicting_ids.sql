-- Ids at several distinct positions, with the largest distance between two of them.
WITH t AS (SELECT 'R' AS side, id, lon, lat FROM track_points UNION ALL SELECT 'S', id, lon, lat FROM landmark_points),
u AS (SELECT * FROM t WHERE id IS NOT NULL AND isfinite(lon) AND isfinite(lat))
SELECT a.side, a.id, count(DISTINCT (b.lon, b.lat)) AS positions, max(sqrt((b.lon - a.lon) * (b.lon - a.lon) + (b.lat - a.lat) * (b.lat - a.lat))) AS spread FROM (SELECT DISTINCT side, id, lon, lat FROM u) a JOIN (SELECT DISTINCT side, id, lon, lat FROM u) b USING (side, id) GROUP BY a.side, a.id HAVING count(DISTINCT (b.lon, b.lat)) >= 2
