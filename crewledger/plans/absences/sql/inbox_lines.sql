-- Every non-blank line of the inbox's files, as unquoted cells, beside its file's header.
WITH files AS (
    SELECT file_name, kind,
           regexp_split_to_array(ltrim(decode(content), chr(65279)), '\r\n|\r|\n') AS lines
    FROM inbox_files
), numbered AS (
    SELECT file_name, kind, generate_subscripts(lines, 1) - 1 AS line_no, unnest(lines) AS line
    FROM files
), split AS (
    SELECT file_name, kind, line_no, [
        nullif(CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
        FOR cell IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"[^,]*|[^,]*)', 1)
    ] AS cells
    FROM numbered
    WHERE trim(line) <> ''
)
SELECT body.*, head.cells AS header
FROM split AS body
JOIN split AS head ON head.file_name = body.file_name AND head.line_no = 0
WHERE body.line_no > 0
