-- Cell side and grid size over the box of each valid settings row.
WITH v AS (SELECT * FROM run_settings WHERE isfinite(eps) AND eps > 0 AND cell_factor >= 1 AND (k IS NULL OR k >= 0))
SELECT run_id, cell_factor * eps AS cell_size,
       CAST(ceil((max_lon - min_lon) / (cell_factor * eps)) - 1 AS BIGINT) AS cells_x,
       CAST(ceil((max_lat - min_lat) / (cell_factor * eps)) - 1 AS BIGINT) AS cells_y
FROM v
