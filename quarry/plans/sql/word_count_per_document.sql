-- doc, word, n: whitespace-token occurrences per document name (base name) and word
WITH files AS (
  SELECT DISTINCT path, file_name, body FROM doc_files WHERE body IS NOT NULL
), tokens AS (
  SELECT file_name AS doc, unnest(regexp_split_to_array(body, '[ \t\n\r\f]+')) AS word FROM files
)
SELECT doc, word, count(*) AS n FROM tokens WHERE word <> '' GROUP BY doc, word
