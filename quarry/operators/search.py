"""Search and description of a corpus: ranked search, exact phrases, keywords and misspelt words.

Words are those of the inverted index (``quarry.functions.text.index_words``) without the empty
one. Query texts are parameter lists of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import LINE_END_PATTERN, body_lines, index_words, strip_ascii_punctuation
from quarry.operators.text import index_tokens

# Parameters of the relevance score: how soon repeated words stop counting, and how much of a
# document's length is held against it.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def _filled_words(text: Column | str) -> Column:
    return F.filter(index_words(text), lambda w: w != F.lit(""))


def _query_words(spark, queries: Iterable[str]) -> DataFrame:
    """``query, word``: the distinct words of each distinct query text."""
    texts = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
    return texts.select("query", F.explode(F.array_distinct(_filled_words("query"))).alias("word"))


def ranked_search(files: DataFrame, queries: Iterable[str], k: int = 10) -> DataFrame:
    """``query, doc, score, pos``: the ``k`` most relevant documents holding any word of a query.

    Rare words weigh more (BM25), and a document gains nothing by its length. Scores are rounded to
    6 decimals; ties go by byte order of the document. The corpus is read once: words no query asks
    for only add to their document's length, so a document sends few rows, whatever it holds.
    """
    spark = files.sparkSession
    wanted = _query_words(spark, queries)
    asked = F.broadcast(wanted.select("word").distinct().withColumn("asked", F.lit(True)))
    words = index_tokens(files).where("word <> ''").join(asked, "word", "left")
    counts = words.groupBy("doc", F.when(F.col("asked"), F.col("word")).alias("word")).agg(F.count("*").alias("tf"))
    counts = counts.checkpoint(eager=True)
    lengths = counts.groupBy("doc").agg(F.sum("tf").alias("len"))
    totals = lengths.agg(F.count("*").alias("n"), F.avg("len").alias("avg")).first()
    found = counts.where("word is not null")
    n_docs, df, tf = F.lit(totals["n"]), F.col("df"), F.col("tf")
    weights = found.groupBy("word").agg(F.count("*").alias("df")).join(F.broadcast(wanted), "word")
    weights = weights.select("query", "word", F.log1p((n_docs - df + 0.5) / (df + 0.5)).alias("weight"))
    damping = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("len") / F.lit(totals["avg"]))
    scored = found.join(lengths, "doc").withColumn("share", (SATURATION + 1) * tf / (tf + damping))
    scored = scored.join(F.broadcast(weights), "word")  # a row for each word of the queries at most
    scores = scored.groupBy("query", "doc").agg(F.round(F.sum(F.col("weight") * F.col("share")), 6).alias("score"))
    return _first_places(scores, "query", "score", "doc", k).select("query", "doc", "score", "pos")


def _first_places(rows: DataFrame, group: str, score: str, tie: str, k: int) -> DataFrame:
    """The ``k`` rows of each group with the highest score, with ``pos`` from 1.

    Every task first keeps ``k`` rows of each group, so a group that most rows belong to is not
    gathered in one place.
    """
    place = F.row_number().over(Window.partitionBy(group).orderBy(F.col(score).desc(), F.col(tie)))
    return rows.withColumn("pos", place).where(F.col("pos") <= k)


def document_keywords(tf: DataFrame, k: int = 10) -> DataFrame:
    """``doc, word, tf, score, pos``: the ``k`` words that set each document apart from the others.

    ``tf`` holds ``word, doc, tf``. A word scores its occurrences times ln(documents / documents
    with the word), rounded to 6 decimals; words that every document holds are left out. Ties go by
    byte order of the word.
    """
    tf = tf.where("word <> ''").checkpoint(eager=True)
    n_docs = tf.select("doc").distinct().count()
    held = tf.groupBy("word").agg(F.count("*").alias("df")).where(F.col("df") < n_docs)
    score = F.round(F.col("tf") * F.ln(F.lit(n_docs) / F.col("df")), 6)
    scored = tf.join(held, "word").select("doc", "word", "tf", score.alias("score"))
    return _first_places(scored, "doc", "score", "word", k)


def phrase_search(files: DataFrame, phrases: Iterable[str]) -> DataFrame:
    """``phrase, path, doc, hits, first_line``: the files holding a phrase, also across line ends.

    A hit is a place where the phrase's words follow one another directly; hits may overlap.
    ``first_line`` is the line of the first hit's first word. Every file is searched where it is
    read: its words are put on one line with a space around each, so that a phrase is found as text
    and nothing is shuffled.
    """
    spark = files.sparkSession
    texts = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string")
    # A parameter list: bounded, so it can travel with the plan.
    wanted = [(r.phrase, r.words) for r in texts.select("phrase", _filled_words("phrase").alias("words")).collect()]
    searched = [F.struct(F.lit(p).alias("phrase"), F.lit(f" {' '.join(w)} ").alias("needle")) for p, w in wanted if w]
    if not searched:
        return spark.createDataFrame([], "phrase string, path string, doc string, hits bigint, first_line bigint")
    line = strip_ascii_punctuation(F.regexp_replace("body", LINE_END_PATTERN, " "))
    text = F.concat(F.lit(" "), F.regexp_replace(line, " +", " "), F.lit(" "))
    text = F.regexp_replace(text, "^ +| +$", " ")
    found = files.select("path", "file_name", "body", text.alias("text")).select(
        "*", F.explode(F.filter(F.array(*searched), lambda s: F.contains(F.col("text"), s["needle"]))).alias("s")
    )
    # The space after a hit may open the next one, so hits are looked for without consuming them.
    hits = F.regexp_count("text", F.concat(F.lit("(?=\\Q"), F.col("s.needle"), F.lit("\\E)")))
    before = F.left(F.col("text"), F.position(F.col("s.needle"), F.col("text")) - 1)
    words_before = F.length(before) - F.length(F.replace(before, F.lit(" ")))
    sizes = F.transform(body_lines("body"), lambda x: F.size(_filled_words(x)))
    first = F.aggregate(
        F.col("sizes"),
        F.struct(F.lit(1).cast("bigint").alias("line"), F.col("words_before").cast("int").alias("left")),
        lambda at, n: F.when(at["left"] < 0, at).when(
            at["left"] < n, F.struct(at["line"].alias("line"), F.lit(-1).alias("left"))
        ).otherwise(F.struct((at["line"] + 1).alias("line"), (at["left"] - n).alias("left"))),
    )
    return found.select(
        "s.phrase", "path", F.col("file_name").alias("doc"), hits.cast("bigint").alias("hits"),
        words_before.alias("words_before"), sizes.alias("sizes"),
    ).select("phrase", "path", "doc", "hits", first["line"].alias("first_line"))


def _one_change_keys(word: Column) -> Column:
    """Keys that two words share if one becomes the other by a single change of a character.

    ``ca*e`` stands for all words with another character there, ``c(at)e`` for both orders of two
    neighbours. A word without one of its characters is shared with that shorter word itself.
    """
    places = F.sequence(F.lit(1), F.length(word))

    def head(i: Column) -> Column:
        return F.substring(word, F.lit(1), i - 1)

    def tail(i: Column) -> Column:
        return F.substring(word, i, F.length(word))

    def swapped(i: Column) -> Column:
        a, b = F.substring(word, i, F.lit(1)), F.substring(word, i + 1, F.lit(1))
        return F.concat(head(i), F.lit("("), F.least(a, b), F.greatest(a, b), F.lit(")"), tail(i + 2))

    def keys(kind: str, found: Column) -> Column:
        return F.transform(F.array_distinct(found), lambda key: F.struct(key.alias("key"), F.lit(kind).alias("kind")))

    return F.concat(
        keys("same", F.transform(places, lambda i: F.concat(head(i), F.lit("*"), tail(i + 1)))),
        keys("same", F.transform(F.filter(places, lambda i: i < F.length(word)), swapped)),
        keys("longer", F.transform(places, lambda i: F.concat(head(i), tail(i + 1)))),
        keys("shorter", F.array(word)),
    )


def misspelt_words(tokens: DataFrame, times: int = 10, min_length: int = 4) -> DataFrame:
    """``word, n, suggestion, suggestion_n``: words that are one change away from a far commoner one.

    ``tokens`` holds ``word``. Lower-cased words of at least ``min_length`` letters count. A change
    adds, removes or replaces one character or swaps two neighbours. The suggestion is the most
    frequent such neighbour, the smallest in byte order among equals, and occurs at least ``times``
    times as often as the word. Words meet by keys for every possible change, and of each key only
    the commonest word matters, so no pairs are formed.
    """
    words = tokens.select(F.lower("word").alias("word")).where(F.col("word").rlike(f"^\\p{{L}}{{{min_length},}}\\z"))
    vocabulary = words.groupBy("word").agg(F.count("*").alias("n"))
    keyed = vocabulary.select("word", "n", F.explode(_one_change_keys(F.col("word"))).alias("k")).select("word", "n", "k.*")
    rated = F.struct((-F.col("n")).alias("neg_n"), "word")
    met = Window.partitionBy("key")

    def commonest(kind: str) -> Column:
        return F.min(F.when(F.col("kind") == kind, rated)).over(met)

    near = keyed.select(
        "word", "n",
        F.when(F.col("kind") == "same", commonest("same"))
        .when(F.col("kind") == "longer", commonest("shorter"))
        .otherwise(commonest("longer")).alias("near"),
    )
    # A word is never that much commoner than itself.
    best = near.where(-F.col("near.neg_n") >= times * F.col("n")).groupBy("word", "n").agg(F.min("near").alias("near"))
    return best.select("word", "n", F.col("near.word").alias("suggestion"), (-F.col("near.neg_n")).alias("suggestion_n"))
