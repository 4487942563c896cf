-- path, line_no, doc, line: one row per text line; a final line end adds no line
WITH files AS (
  SELECT DISTINCT path, file_name, body FROM doc_files WHERE body IS NOT NULL AND body <> ''
), split AS (
  SELECT path, file_name,
         regexp_split_to_array(regexp_replace(body, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS lines
  FROM files
)
SELECT path, CAST(generate_subscripts(lines, 1) AS BIGINT) AS line_no, file_name AS doc, unnest(lines) AS line
FROM split
