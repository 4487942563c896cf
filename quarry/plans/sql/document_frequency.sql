-- word, df, cf: documents holding each index word, and its total occurrences
WITH tokens AS (
WITH files AS (
    SELECT DISTINCT path, file_name, body FROM doc_files WHERE body IS NOT NULL AND body <> ''
  ), split AS (
    SELECT path, file_name,
           regexp_split_to_array(regexp_replace(body, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS lines
    FROM files
  ), lines AS (
    SELECT path, CAST(generate_subscripts(lines, 1) AS BIGINT) AS line_no, file_name AS doc, unnest(lines) AS line
    FROM split
  ), cleaned AS (
    SELECT path, line_no, doc, regexp_replace(line, '[[:punct:]]', '', 'g') AS s FROM lines
  ), words AS (
    SELECT path, line_no, doc,
           CASE WHEN s = '' THEN ['']
                WHEN rtrim(s, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(s, ' '), ' ') END AS w
    FROM cleaned
  )
  SELECT path, line_no, CAST(generate_subscripts(w, 1) AS INTEGER) AS pos, doc, unnest(w) AS word FROM words
)
SELECT word, count(DISTINCT doc) AS df, count(*) AS cf FROM tokens GROUP BY word
