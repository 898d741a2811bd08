-- Per side: row accounting, repeats, moved ids and rows outside the box (-118, 18)-(-68, 50).
WITH t AS (SELECT 'R' AS side, id, lon, lat FROM track_points UNION ALL SELECT 'S', id, lon, lat FROM landmark_points),
u AS (SELECT * FROM t WHERE id IS NOT NULL AND isfinite(lon) AND isfinite(lat)),
d AS (SELECT side, count(*) AS distinct_usable FROM (SELECT DISTINCT side, id, lon, lat FROM u) GROUP BY side),
m AS (SELECT side, count(*) AS moved_ids FROM (SELECT side, id FROM (SELECT DISTINCT side, id, lon, lat FROM u) GROUP BY side, id HAVING count(*) >= 2) GROUP BY side),
c AS (SELECT side, count(*) AS rows,
        count(*) FILTER (WHERE id IS NULL) AS null_id,
        count(*) FILTER (WHERE id IS NOT NULL AND (lon IS NULL OR lat IS NULL)) AS null_coordinate,
        count(*) FILTER (WHERE id IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND NOT (isfinite(lon) AND isfinite(lat))) AS non_finite,
        count(*) FILTER (WHERE id IS NOT NULL AND isfinite(lon) AND isfinite(lat)) AS usable,
        count(*) FILTER (WHERE id IS NOT NULL AND isfinite(lon) AND isfinite(lat) AND NOT (lon BETWEEN -118.0 AND -68.0 AND lat BETWEEN 18.0 AND 50.0)) AS outside_box
      FROM t GROUP BY side)
SELECT sd.side, coalesce(rows, 0) AS rows, coalesce(null_id, 0) AS null_id, coalesce(null_coordinate, 0) AS null_coordinate,
       coalesce(non_finite, 0) AS non_finite, coalesce(usable, 0) AS usable,
       coalesce(usable, 0) - coalesce(distinct_usable, 0) AS repeated, coalesce(moved_ids, 0) AS moved_ids,
       coalesce(outside_box, 0) AS outside_box
FROM (VALUES ('R'), ('S')) sd(side) LEFT JOIN c USING (side) LEFT JOIN d USING (side) LEFT JOIN m USING (side)
