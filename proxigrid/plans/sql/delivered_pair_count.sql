-- Distinct pairs within 0.003 per (R file, S file) of the latest deliveries.
WITH t AS (SELECT file_name, line_no, loaded_at, line,
          CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text FROM point_lines),
f AS (SELECT *, string_split(text, chr(9)) AS parts FROM t),
p AS (SELECT *, len(parts) AS n, parts[1] AS f1, parts[2] AS f2, parts[3] AS f3 FROM f),
c AS (SELECT *, text = '' AS blank,
        CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS id,
        CASE WHEN regexp_full_match(f2, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f2 AS DOUBLE)) THEN TRY_CAST(f2 AS DOUBLE) END AS lon,
        CASE WHEN regexp_full_match(f3, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f3 AS DOUBLE)) THEN TRY_CAST(f3 AS DOUBLE) END AS lat
      FROM p),
k AS (SELECT *, NOT blank AND n = 3 AND id IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AS point,
        CASE WHEN blank THEN NULL WHEN n <> 3 THEN 'fields' WHEN id IS NULL THEN 'id'
             WHEN lon IS NULL OR lat IS NULL THEN 'coordinate' END AS reason FROM c),
latest AS (SELECT file_name, max(loaded_at) AS loaded_at FROM point_lines GROUP BY file_name),
cur AS (SELECT k.* FROM k JOIN latest USING (file_name, loaded_at)),
pts AS (SELECT CASE WHEN starts_with(file_name, 'tracks/') THEN 'R' WHEN starts_with(file_name, 'landmarks/') THEN 'S' END AS side, file_name, id, lon, lat FROM cur WHERE point),
r AS (SELECT * FROM pts WHERE side = 'R'), s AS (SELECT * FROM pts WHERE side = 'S'),
fp AS (SELECT DISTINCT r.file_name AS r_file, s.file_name AS s_file, r.id AS r_id, s.id AS s_id
       FROM r JOIN s ON s.lon BETWEEN r.lon - 0.00303e0 AND r.lon + 0.00303e0
       WHERE sqrt((s.lon - r.lon) * (s.lon - r.lon) + (s.lat - r.lat) * (s.lat - r.lat)) <= 0.003e0)
SELECT r_file, s_file, count(*) AS pairs FROM fp GROUP BY ALL
