-- Pair count and number of dense R ids at the end of each load day, joined anew for every day.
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
days AS (SELECT DISTINCT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS day FROM point_lines),
latest AS (SELECT day, file_name, max(loaded_at) AS loaded_at FROM point_lines, days WHERE CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) <= day GROUP BY day, file_name),
pts AS (SELECT day, file_name, id, lon, lat FROM k JOIN latest USING (file_name, loaded_at) WHERE point),
pairs AS (SELECT DISTINCT r.day, r.id AS r_id, s.id AS s_id
          FROM pts r JOIN pts s ON r.day = s.day AND s.lon BETWEEN r.lon - 0.00303e0 AND r.lon + 0.00303e0
          WHERE starts_with(r.file_name, 'tracks/') AND starts_with(s.file_name, 'landmarks/')
            AND sqrt((s.lon - r.lon) * (s.lon - r.lon) + (s.lat - r.lat) * (s.lat - r.lat)) <= 0.003e0),
per_id AS (SELECT day, r_id, count(*) AS n FROM pairs GROUP BY day, r_id)
SELECT day, CAST(coalesce(sum(n), 0) AS BIGINT) AS pair_count, count(n) FILTER (n > 10) AS dense_point_count
FROM days LEFT JOIN per_id USING (day) GROUP BY day
