-- Per rail line: distinct vertex ids and distinct landmark ids within 0.003 of any vertex.
WITH r AS (SELECT * FROM track_points WHERE id IS NOT NULL AND isfinite(lon) AND isfinite(lat) AND line_id IS NOT NULL),
s AS (SELECT * FROM landmark_points WHERE id IS NOT NULL AND isfinite(lon) AND isfinite(lat)),
near AS (
  SELECT DISTINCT r.line_id, s.id AS s_id
  FROM r JOIN s ON s.lon BETWEEN r.lon - 0.00303e0 AND r.lon + 0.00303e0
  WHERE sqrt((s.lon - r.lon) * (s.lon - r.lon) + (s.lat - r.lat) * (s.lat - r.lat)) <= 0.003e0)
SELECT v.line_id, v.vertices, coalesce(n.landmark_points, 0) AS landmark_points
FROM (SELECT line_id, count(DISTINCT id) AS vertices FROM r GROUP BY line_id) v
LEFT JOIN (SELECT line_id, count(*) AS landmark_points FROM near GROUP BY line_id) n USING (line_id)
