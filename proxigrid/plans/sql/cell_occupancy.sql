-- Rows per occupied cell for each side.
WITH g AS (SELECT -118.0e0 AS x0, 18.0e0 AS y0, 0.003e0 AS eps, 4 * 0.003e0 AS c),
r AS (SELECT * FROM track_points WHERE id IS NOT NULL AND isfinite(lon) AND isfinite(lat)),
s AS (SELECT * FROM landmark_points WHERE id IS NOT NULL AND isfinite(lon) AND isfinite(lat)),
env AS (SELECT id, lon, lat,
          CAST(floor((lon - x0 - eps) / c) AS BIGINT) AS min_cell_x,
          CAST(floor((lon - x0 + eps) / c) AS BIGINT) AS max_cell_x,
          CAST(floor((lat - y0 - eps) / c) AS BIGINT) AS min_cell_y,
          CAST(floor((lat - y0 + eps) / c) AS BIGINT) AS max_cell_y FROM r, g),
r_cells AS (SELECT id, lon, lat, cell_x, unnest(generate_series(min_cell_y, max_cell_y)) AS cell_y
            FROM (SELECT *, unnest(generate_series(min_cell_x, max_cell_x)) AS cell_x FROM env)),
s_cells AS (SELECT id, lon, lat, CAST(floor((lon - x0) / c) AS BIGINT) AS cell_x,
                   CAST(floor((lat - y0) / c) AS BIGINT) AS cell_y FROM s, g),
cost AS (SELECT cell_x, cell_y, rl.n AS r_copies, sl.n AS s_rows, rl.n * sl.n AS candidates
         FROM (SELECT cell_x, cell_y, count(*) AS n FROM r_cells GROUP BY ALL) rl
         JOIN (SELECT cell_x, cell_y, count(*) AS n FROM s_cells GROUP BY ALL) sl USING (cell_x, cell_y))
SELECT 'R' AS side, cell_x, cell_y, count(*) AS point_count FROM r_cells GROUP BY ALL UNION ALL SELECT 'S', cell_x, cell_y, count(*) FROM s_cells GROUP BY ALL
