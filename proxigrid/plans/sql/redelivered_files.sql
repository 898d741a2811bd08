-- Files delivered twice or more, with the lines the latest delivery changed from the one before.
WITH d AS (SELECT file_name, loaded_at, row_number() OVER (PARTITION BY file_name ORDER BY loaded_at DESC) AS pos,
                  count(*) OVER (PARTITION BY file_name) AS deliveries
           FROM (SELECT DISTINCT file_name, loaded_at FROM point_lines)),
a AS (SELECT l.file_name, l.line_no, l.line FROM point_lines l JOIN d USING (file_name, loaded_at) WHERE d.pos = 1 AND d.deliveries >= 2),
b AS (SELECT l.file_name, l.line_no, l.line FROM point_lines l JOIN d USING (file_name, loaded_at) WHERE d.pos = 2),
ch AS (SELECT coalesce(a.file_name, b.file_name) AS file_name, count(*) AS changed_lines
       FROM a FULL JOIN b ON a.file_name = b.file_name AND a.line_no = b.line_no
       WHERE a.line IS NULL OR b.line IS NULL OR a.line <> b.line GROUP BY 1)
SELECT d.file_name, max(d.deliveries) AS deliveries, min(d.loaded_at) AS first_loaded_at, max(d.loaded_at) AS last_loaded_at,
       coalesce(max(ch.changed_lines), 0) AS changed_lines
FROM d LEFT JOIN ch USING (file_name) WHERE d.deliveries >= 2 GROUP BY d.file_name
