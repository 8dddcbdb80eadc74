WITH l AS (SELECT file_name, line_number, regexp_replace(line, '\r$', '') AS text FROM landing_files),
 split AS (SELECT *, list_transform(regexp_extract_all(text, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
   lambda f: CASE WHEN (CASE WHEN f LIKE '"%' AND f LIKE '%"' AND length(f) >= 2 THEN replace(f[2:-2], '""', '"') ELSE f END) = '' THEN NULL
                  ELSE (CASE WHEN f LIKE '"%' AND f LIKE '%"' AND length(f) >= 2 THEN replace(f[2:-2], '""', '"') ELSE f END) END) AS fields FROM l),
 h AS (SELECT file_name, text AS header_text, fields AS header FROM split WHERE line_number = 1),
 p AS (SELECT split_part(s.file_name, '.', 1) AS table_name, s.file_name, s.line_number, s.fields, h.header
       FROM split s JOIN h USING (file_name) WHERE s.line_number > 1 AND trim(s.text) <> '' AND s.text <> h.header_text)
SELECT file_name, line_number, CAST(len(header) AS INTEGER) AS expected_fields, CAST(len(fields) AS INTEGER) AS found_fields,
  CASE WHEN len(fields) < len(header) THEN 'short' ELSE 'long' END AS reason
FROM p WHERE len(fields) <> len(header)
