WITH files AS (
    SELECT file_name, string_agg(content, '' ORDER BY block_number) AS text FROM review_exports GROUP BY file_name
), records AS (
    -- Fields up to a line end: quoted (perhaps left open, perhaps with text behind the closing quote) or plain.
    SELECT file_name, list_filter(regexp_extract_all(text,
        '((?:(?:"(?:[^"]|"")*(?:"[^,\r\n]*)?|[^",\r\n][^,\r\n]*|),)*(?:"(?:[^"]|"")*(?:"[^,\r\n]*)?|[^",\r\n][^,\r\n]*|))(?:[\r\n]|$)',
        1), lambda r: r <> '') AS found
    FROM files
), numbered AS (
    SELECT file_name, unnest(found) AS record, generate_subscripts(found, 1) - 1 AS record_number FROM records
)
SELECT file_name, record_number::BIGINT AS record_number,
    list_transform(regexp_extract_all(',' || record, ',("(?:[^"]|"")*(?:"[^,]*)?|[^,]*)', 1), lambda f: nullif(
        CASE WHEN starts_with(f, '"')
             THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"') || regexp_extract(f, '^"(?:[^"]|"")*"([^,]*)$', 1)
             ELSE f END, '')) AS fields
FROM numbered
WHERE record_number > 0
