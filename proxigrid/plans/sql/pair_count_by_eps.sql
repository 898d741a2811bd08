-- Distinct pairs at every valid radius of the settings.
WITH v AS (SELECT * FROM run_settings WHERE isfinite(eps) AND eps > 0 AND cell_factor >= 1 AND (k IS NULL OR k >= 0)),
r AS (SELECT * FROM track_points WHERE id IS NOT NULL AND isfinite(lon) AND isfinite(lat)),
s AS (SELECT * FROM landmark_points WHERE id IS NOT NULL AND isfinite(lon) AND isfinite(lat)),
big AS (SELECT max(eps) AS e FROM v),
pairs AS (
  SELECT r.id AS r_id, s.id AS s_id,
         min(sqrt((s.lon - r.lon) * (s.lon - r.lon) + (s.lat - r.lat) * (s.lat - r.lat))) AS distance
  FROM r JOIN s ON s.lon BETWEEN r.lon - 1.01 * (SELECT e FROM big) AND r.lon + 1.01 * (SELECT e FROM big)
  WHERE sqrt((s.lon - r.lon) * (s.lon - r.lon) + (s.lat - r.lat) * (s.lat - r.lat)) <= (SELECT e FROM big)
  GROUP BY r.id, s.id),
radii AS (SELECT DISTINCT eps FROM v),
by_eps AS (SELECT radii.eps, count(p.r_id) AS pair_count FROM radii LEFT JOIN pairs p ON p.distance <= radii.eps GROUP BY radii.eps)
SELECT eps, pair_count FROM by_eps
