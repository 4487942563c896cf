-- word, n: occurrences of every whitespace-separated token (space, tab, LF, CR, form feed)
WITH files AS (
  SELECT DISTINCT path, body FROM doc_files WHERE body IS NOT NULL
), tokens AS (
  SELECT unnest(regexp_split_to_array(body, '[ \t\n\r\f]+')) AS word FROM files
)
SELECT word, count(*) AS n FROM tokens WHERE word <> '' GROUP BY word
