-- Per valid radius, the submitted cell factor with the least copies plus candidates.
WITH v AS (SELECT * FROM run_settings WHERE isfinite(eps) AND eps > 0 AND cell_factor >= 1 AND (k IS NULL OR k >= 0)),
r AS (SELECT * FROM track_points WHERE id IS NOT NULL AND isfinite(lon) AND isfinite(lat)),
s AS (SELECT * FROM landmark_points WHERE id IS NOT NULL AND isfinite(lon) AND isfinite(lat)),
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
SELECT eps, cell_factor, CAST(copies AS BIGINT) AS copies, CAST(candidates AS BIGINT) AS candidates, CAST(copies + candidates AS BIGINT) AS cost
FROM (SELECT *, row_number() OVER (PARTITION BY eps ORDER BY copies + candidates, cell_factor) AS pos FROM costs) WHERE pos = 1
