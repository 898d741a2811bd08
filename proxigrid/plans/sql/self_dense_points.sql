-- R ids with more than 10 R ids (itself included) within 0.003.
WITH r AS (SELECT * FROM track_points WHERE id IS NOT NULL AND isfinite(lon) AND isfinite(lat)),
every_pair AS (
  SELECT a.id AS r_id, b.id AS s_id,
         sqrt((b.lon - a.lon) * (b.lon - a.lon) + (b.lat - a.lat) * (b.lat - a.lat)) AS distance
  FROM r a JOIN r b ON b.lon BETWEEN a.lon - 0.00303e0 AND a.lon + 0.00303e0),
pairs AS (SELECT DISTINCT r_id, s_id FROM every_pair WHERE distance <= 0.003e0)
SELECT r_id, count(*) AS neighbor_count FROM pairs GROUP BY r_id HAVING count(*) > 10
