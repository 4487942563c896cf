-- path, doc, word: one row per whitespace-separated token occurrence
WITH files AS (
  SELECT DISTINCT path, file_name, body FROM doc_files WHERE body IS NOT NULL
), tokens AS (
  SELECT path, file_name AS doc, unnest(regexp_split_to_array(body, '[ \t\n\r\f]+')) AS word FROM files
)
SELECT path, doc, word FROM tokens WHERE word <> ''
