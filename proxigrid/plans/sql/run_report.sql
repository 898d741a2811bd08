-- Pair count, grid size over (-118, 18)-(-68, 50) and candidate count at eps 0.003, factor 4.
WITH g AS (SELECT -118.0e0 AS x0, 18.0e0 AS y0, 0.003e0 AS eps, 4 * 0.003e0 AS c),
r AS (SELECT * FROM track_points WHERE id IS NOT NULL AND isfinite(lon) AND isfinite(lat)),
s AS (SELECT * FROM landmark_points WHERE id IS NOT NULL AND isfinite(lon) AND isfinite(lat)),
pairs AS (SELECT DISTINCT r.id, s.id FROM r JOIN s ON s.lon BETWEEN r.lon - 0.00303e0 AND r.lon + 0.00303e0
          WHERE sqrt((s.lon - r.lon) * (s.lon - r.lon) + (s.lat - r.lat) * (s.lat - r.lat)) <= 0.003e0),
env AS (SELECT CAST(floor((lon - x0 - eps) / c) AS BIGINT) AS a, CAST(floor((lon - x0 + eps) / c) AS BIGINT) AS b,
               CAST(floor((lat - y0 - eps) / c) AS BIGINT) AS lo, CAST(floor((lat - y0 + eps) / c) AS BIGINT) AS hi FROM r, g),
r_cells AS (SELECT cell_x, unnest(generate_series(lo, hi)) AS cell_y FROM (SELECT *, unnest(generate_series(a, b)) AS cell_x FROM env)),
s_cells AS (SELECT CAST(floor((lon - x0) / c) AS BIGINT) AS cell_x, CAST(floor((lat - y0) / c) AS BIGINT) AS cell_y FROM s, g),
cand AS (SELECT coalesce(sum(rl.n * sl.n), 0) AS n
         FROM (SELECT cell_x, cell_y, count(*) AS n FROM r_cells GROUP BY ALL) rl
         JOIN (SELECT cell_x, cell_y, count(*) AS n FROM s_cells GROUP BY ALL) sl USING (cell_x, cell_y))
SELECT (SELECT count(*) FROM pairs) AS pair_count,
       CAST(ceil((-68.0e0 - -118.0e0) / (4 * 0.003e0)) - 1 AS BIGINT) AS cells_x,
       CAST(ceil((50.0e0 - 18.0e0) / (4 * 0.003e0)) - 1 AS BIGINT) AS cells_y,
       CAST((SELECT n FROM cand) AS BIGINT) AS candidate_count
