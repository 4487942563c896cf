-- query, doc, hits, pos: documents holding every word of the default query texts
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
), wanted(query, word, n_words) AS (
  VALUES ('pe Tor', 'pe', 2), ('pe Tor', 'Tor', 2), ('Tor pe', 'pe', 2), ('Tor pe', 'Tor', 2), ('manan', 'manan', 1),
         ('pe, pe manan Tor.', 'pe', 3), ('pe, pe manan Tor.', 'manan', 3), ('pe, pe manan Tor.', 'Tor', 3),
         ('pe no-such-word', 'pe', 2), ('pe no-such-word', 'nosuchword', 2)
), found AS (
  SELECT query, doc, CAST(count(*) AS BIGINT) AS hits
  FROM tokens JOIN wanted USING (word) GROUP BY query, doc, n_words HAVING count(DISTINCT word) = n_words
)
SELECT query, doc, hits, row_number() OVER (PARTITION BY query ORDER BY hits DESC, doc) AS pos FROM found
