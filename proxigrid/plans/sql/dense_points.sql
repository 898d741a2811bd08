-- R ids with more than 10 distinct S neighbors within 0.003.
WITH r AS (SELECT * FROM track_points WHERE id IS NOT NULL AND isfinite(lon) AND isfinite(lat)),
s AS (SELECT * FROM landmark_points WHERE id IS NOT NULL AND isfinite(lon) AND isfinite(lat)),
every_pair AS (
  SELECT r.id AS r_id, s.id AS s_id,
         sqrt((s.lon - r.lon) * (s.lon - r.lon) + (s.lat - r.lat) * (s.lat - r.lat)) AS distance
  FROM r JOIN s ON s.lon BETWEEN r.lon - 0.00303e0 AND r.lon + 0.00303e0),
pairs AS (SELECT r_id, s_id, min(distance) AS distance FROM every_pair WHERE distance <= 0.003e0 GROUP BY r_id, s_id)
SELECT r_id, count(*) AS neighbor_count FROM pairs GROUP BY r_id HAVING count(*) > 10
