-- Per valid (eps, cell_factor): grid size over the box, candidate count and pair count.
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
by_eps AS (SELECT radii.eps, count(p.r_id) AS pair_count FROM radii LEFT JOIN pairs p ON p.distance <= radii.eps GROUP BY radii.eps),
combos AS (SELECT DISTINCT eps, cell_factor, min_lon AS x0, min_lat AS y0, cell_factor * eps AS c FROM v),
env AS (SELECT eps, cell_factor,
          CAST(floor((lon - x0 - eps) / c) AS BIGINT) AS a, CAST(floor((lon - x0 + eps) / c) AS BIGINT) AS b,
          CAST(floor((lat - y0 - eps) / c) AS BIGINT) AS lo_y, CAST(floor((lat - y0 + eps) / c) AS BIGINT) AS hi_y
        FROM r, combos),
r_cells AS (SELECT eps, cell_factor, cell_x, unnest(generate_series(lo_y, hi_y)) AS cell_y
            FROM (SELECT *, unnest(generate_series(a, b)) AS cell_x FROM env)),
s_cells AS (SELECT eps, cell_factor, CAST(floor((lon - x0) / c) AS BIGINT) AS cell_x,
                   CAST(floor((lat - y0) / c) AS BIGINT) AS cell_y FROM s, combos),
rl AS (SELECT eps, cell_factor, cell_x, cell_y, count(*) AS n FROM r_cells GROUP BY ALL),
sl AS (SELECT eps, cell_factor, cell_x, cell_y, count(*) AS n FROM s_cells GROUP BY ALL),
costs AS (SELECT c.eps, c.cell_factor,
            (SELECT coalesce(sum(n), 0) FROM rl WHERE rl.eps = c.eps AND rl.cell_factor = c.cell_factor) AS copies,
            (SELECT coalesce(sum(rl.n * sl.n), 0) FROM rl JOIN sl USING (eps, cell_factor, cell_x, cell_y)
              WHERE rl.eps = c.eps AND rl.cell_factor = c.cell_factor) AS candidates
          FROM combos c)
SELECT c.eps, c.cell_factor,
  CAST(ceil((d.max_lon - d.min_lon) / (c.cell_factor * c.eps)) - 1 AS BIGINT) AS cells_x,
  CAST(ceil((d.max_lat - d.min_lat) / (c.cell_factor * c.eps)) - 1 AS BIGINT) AS cells_y,
  CAST(c.candidates AS BIGINT) AS candidate_count, b.pair_count
FROM costs c JOIN (SELECT DISTINCT eps, cell_factor, min_lon, min_lat, max_lon, max_lat FROM v) d USING (eps, cell_factor)
JOIN by_eps b USING (eps)
