"""Reference SQL (DuckDB dialect) for the search queries, over the raw tables as views.

The query texts are the default ones of ``quarry.plans.search_jobs``.
"""

# path, doc, line_no, pos, word: the words of every file that are not empty.
_WORDS = r"""files AS (
  SELECT DISTINCT path, file_name, body FROM doc_files WHERE body IS NOT NULL AND body <> ''
), lines AS (
  SELECT path, file_name AS doc, CAST(generate_subscripts(l, 1) AS BIGINT) AS line_no, unnest(l) AS line
  FROM (SELECT *, regexp_split_to_array(body, '\r\n|\r|\n') AS l FROM files)
), cut AS (
  SELECT path, doc, line_no, string_split(regexp_replace(line, '[[:punct:]]', '', 'g'), ' ') AS w FROM lines
), words AS (
  SELECT * FROM (
    SELECT path, doc, line_no, CAST(generate_subscripts(w, 1) AS BIGINT) AS pos, unnest(w) AS word FROM cut
  ) WHERE word <> ''
), tf AS (
  SELECT doc, word, count(*) AS tf FROM words GROUP BY doc, word
)"""

RANKED_SEARCH_SQL = f"""WITH {_WORDS}, wanted(query, word) AS (
  VALUES ('pe', 'pe'), ('Tor manan', 'Tor'), ('Tor manan', 'manan'), ('manan Tor', 'manan'), ('manan Tor', 'Tor'),
         ('pe, riteansel: pe!', 'pe'), ('pe, riteansel: pe!', 'riteansel'), ('火鳥雲川 ze', '火鳥雲川'), ('火鳥雲川 ze', 'ze'),
         ('gorfi no-such-word', 'gorfi'), ('gorfi no-such-word', 'nosuchword')
), lens AS (
  SELECT doc, sum(tf) AS len FROM tf GROUP BY doc
), totals AS (
  SELECT count(*) AS n, avg(len) AS a FROM lens
), df AS (
  SELECT word, count(*) AS df FROM tf GROUP BY word
), scores AS (
  SELECT query, doc, round(sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * CAST(2.2 AS DOUBLE) * tf
                               / (tf + CAST(1.2 AS DOUBLE) * (0.25 + CAST(0.75 AS DOUBLE) * len / a))), 6) AS score
  FROM wanted JOIN tf USING (word) JOIN df USING (word) JOIN lens USING (doc), totals GROUP BY query, doc
)
SELECT query, doc, score, CAST(row_number() OVER (PARTITION BY query ORDER BY score DESC, doc) AS INTEGER) AS pos
FROM scores QUALIFY pos <= 10"""

DOCUMENT_KEYWORDS_SQL = f"""WITH {_WORDS}, df AS (
  SELECT word, count(*) AS df FROM tf GROUP BY word
), scores AS (
  SELECT doc, word, tf, round(tf * ln(CAST(n AS DOUBLE) / df), 6) AS score
  FROM tf JOIN df USING (word), (SELECT count(DISTINCT doc) AS n FROM tf) WHERE df < n
)
SELECT doc, word, tf, score, CAST(row_number() OVER (PARTITION BY doc ORDER BY score DESC, word) AS INTEGER) AS pos
FROM scores QUALIFY pos <= 10"""

PHRASE_SEARCH_SQL = f"""WITH {_WORDS}, wanted(phrase, w) AS (
  VALUES ('pe', ['pe']), ('pe pe', ['pe', 'pe']), ('pe, riteansel; pe', ['pe', 'riteansel', 'pe']),
         ('теворажи pe', ['теворажи', 'pe']), ('pe pe pe', ['pe', 'pe', 'pe']), ('no such phrase', ['no', 'such', 'phrase'])
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY line_no, pos) AS place FROM words
), hits AS (
  SELECT phrase, a.path, a.doc, a.line_no FROM wanted JOIN placed a ON a.word = w[1]
  LEFT JOIN placed b ON b.path = a.path AND b.place = a.place + 1
  LEFT JOIN placed c ON c.path = a.path AND c.place = a.place + 2
  WHERE (len(w) < 2 OR b.word = w[2]) AND (len(w) < 3 OR c.word = w[3])
)
SELECT phrase, path, doc, count(*) AS hits, min(line_no) AS first_line FROM hits GROUP BY phrase, path, doc"""

MISSPELT_WORDS_SQL = f"""WITH {_WORDS}, v AS (
  SELECT lower(word) AS word, count(*) AS n FROM words GROUP BY 1
  HAVING regexp_full_match(lower(word), '\\p{{L}}{{4,}}')
), places AS (
  SELECT word, n, unnest(generate_series(1, length(word))) AS i FROM v
), replaced AS (
  SELECT word, n, left(word, i - 1) || '*' || substr(word, i + 1) AS k FROM places
), removed AS (
  SELECT DISTINCT word, n, left(word, i - 1) || substr(word, i + 1) AS k FROM places
), turned AS (
  SELECT DISTINCT word, n, left(word, i - 1) || word[i + 1] || word[i] || substr(word, i + 2) AS k
  FROM places WHERE i < length(word)
), near AS (
  SELECT a.word, a.n, b.word AS suggestion, b.n AS suggestion_n FROM replaced a JOIN replaced b USING (k)
  UNION ALL SELECT a.word, a.n, v.word, v.n FROM removed a JOIN v ON v.word = a.k
  UNION ALL SELECT v.word, v.n, a.word, a.n FROM removed a JOIN v ON v.word = a.k
  UNION ALL SELECT a.word, a.n, v.word, v.n FROM turned a JOIN v ON v.word = a.k
)
SELECT word, n, suggestion, suggestion_n FROM near WHERE suggestion_n >= 10 * n
QUALIFY row_number() OVER (PARTITION BY word ORDER BY suggestion_n DESC, suggestion) = 1"""
