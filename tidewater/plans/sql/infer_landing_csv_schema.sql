WITH l AS (SELECT file_name, line_number, regexp_replace(line, '\r$', '') AS text FROM landing_files),
 split AS (SELECT *, list_transform(regexp_extract_all(text, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
   lambda f: CASE WHEN (CASE WHEN f LIKE '"%' AND f LIKE '%"' AND length(f) >= 2 THEN replace(f[2:-2], '""', '"') ELSE f END) = '' THEN NULL
                  ELSE (CASE WHEN f LIKE '"%' AND f LIKE '%"' AND length(f) >= 2 THEN replace(f[2:-2], '""', '"') ELSE f END) END) AS fields FROM l),
 h AS (SELECT file_name, text AS header_text, fields AS header FROM split WHERE line_number = 1),
 p AS (SELECT split_part(s.file_name, '.', 1) AS table_name, s.file_name, s.line_number, s.fields, h.header
       FROM split s JOIN h USING (file_name) WHERE s.line_number > 1 AND trim(s.text) <> '' AND s.text <> h.header_text),
 cells AS (SELECT table_name, i AS pos, fields[i] AS value FROM p, range(1, len(header) + 1) r(i) WHERE i <= len(fields) AND fields[i] IS NOT NULL),
 st AS (SELECT table_name, pos,
   bool_and(regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL) AS all_int,
   bool_and(regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR regexp_full_match(lower(value), '[+-]?(nan|inf|infinity)')) AS all_double
   FROM cells GROUP BY ALL),
 hd AS (SELECT table_name, arg_min(header, file_name) AS header FROM (SELECT split_part(file_name, '.', 1) AS table_name, file_name, header FROM h) GROUP BY table_name),
 cols AS (SELECT table_name, i AS pos, header[i] AS column_name FROM hd, range(1, len(header) + 1) r(i))
SELECT c.table_name, CAST(c.pos AS INTEGER) AS position, c.column_name,
  CASE WHEN st.all_int THEN 'BIGINT' WHEN st.all_double THEN 'DOUBLE' ELSE 'STRING' END AS spark_type
FROM cols c LEFT JOIN st USING (table_name, pos)
