-- Every (R copy, S row) sharing a cell at eps 0.003, factor 4, origin (-118, 18).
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
                   CAST(floor((lat - y0) / c) AS BIGINT) AS cell_y FROM s, g)
SELECT cell_x, cell_y, r_cells.id AS r_id, r_cells.lon AS r_lon, r_cells.lat AS r_lat, s_cells.id AS s_id, s_cells.lon AS s_lon, s_cells.lat AS s_lat FROM r_cells JOIN s_cells USING (cell_x, cell_y)
