-- Per area landmark: how many rail lines pass within 0.003, and the nearest of them with its distance.
WITH r AS (SELECT * FROM track_points WHERE id IS NOT NULL AND isfinite(lon) AND isfinite(lat) AND line_id IS NOT NULL),
s AS (SELECT * FROM landmark_points WHERE id IS NOT NULL AND isfinite(lon) AND isfinite(lat) AND landmark_id IS NOT NULL),
every_pair AS (
  SELECT landmark_id, line_id, sqrt((s.lon - r.lon) * (s.lon - r.lon) + (s.lat - r.lat) * (s.lat - r.lat)) AS distance
  FROM r JOIN s ON s.lon BETWEEN r.lon - 0.00303e0 AND r.lon + 0.00303e0),
near AS (SELECT landmark_id, line_id, min(distance) AS distance FROM every_pair WHERE distance <= 0.003e0 GROUP BY ALL),
ranked AS (SELECT *, count(*) OVER (PARTITION BY landmark_id) AS lines,
                  row_number() OVER (PARTITION BY landmark_id ORDER BY distance, line_id) AS place FROM near)
SELECT landmark_id, coalesce(lines, 0) AS lines, line_id, distance
FROM (SELECT DISTINCT landmark_id FROM s) LEFT JOIN (SELECT * FROM ranked WHERE place = 1) USING (landmark_id)
