"""Text operators: lines, the two tokenizers, counts, term frequencies and posting lists.

Inputs are corpora ``(path, file_name, body)`` with one row per distinct path (see
``quarry.sources.corpus``). Null bodies produce no rows because ``explode`` skips null arrays.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import body_lines, index_words, whitespace_split


def document_lines(files: DataFrame) -> DataFrame:
    """One row per text line: ``path, line_no, doc, line`` (``line_no`` counts from 1)."""
    return files.select(
        "path",
        F.col("file_name").alias("doc"),
        F.posexplode(body_lines("body")).alias("line_pos", "line"),
    ).select("path", (F.col("line_pos") + 1).cast("bigint").alias("line_no"), "doc", "line")


def whitespace_tokens(files: DataFrame) -> DataFrame:
    """One row per word-count token occurrence: ``path, doc, word``.

    Line ends are separators themselves, so whole bodies are tokenized without cutting lines.
    """
    return files.select(
        "path", F.col("file_name").alias("doc"), F.explode(whitespace_split("body")).alias("word")
    )


def index_tokens(files: DataFrame) -> DataFrame:
    """One row per index word: ``path, line_no, pos, doc, word`` (``pos`` counts from 1)."""
    return document_lines(files).select(
        "path", "line_no", "doc", F.posexplode(index_words("line")).alias("word_pos", "word")
    ).select("path", "line_no", (F.col("word_pos") + 1).alias("pos"), "doc", "word")


def count_tokens(tokens: DataFrame) -> DataFrame:
    """``word, n``: occurrences per word, combined map-side before the shuffle."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def count_tokens_per_document(tokens: DataFrame) -> DataFrame:
    """``doc, word, n``: occurrences per document name and word."""
    return tokens.groupBy("doc", "word").agg(F.count(F.lit(1)).alias("n"))


def term_frequency(tokens: DataFrame) -> DataFrame:
    """``word, doc, tf``: true occurrence counts of each word in each document.

    Partial aggregation happens before the shuffle, so a document pooling many files (one hot
    base name) sends one partial count per task, not one row per occurrence.
    """
    return tokens.groupBy("word", "doc").agg(F.count(F.lit(1)).alias("tf"))


def document_frequency(tf: DataFrame) -> DataFrame:
    """``word, df, cf``: documents holding each word and its total occurrences."""
    return tf.groupBy("word").agg(
        F.count(F.lit(1)).alias("df"), F.sum("tf").cast("bigint").alias("cf")
    )


def collect_postings(tf: DataFrame) -> DataFrame:
    """``word, postings``: each word's documents, most frequent first, ties by document name.

    Sorting on ``(-tf, doc)`` gives the order in one ``sort_array`` with natural struct
    ordering; string comparison in Spark is UTF-8 byte order. The count is not carried a second
    time: it is the negated sort key.
    """
    keyed = F.struct((-F.col("tf")).alias("neg_tf"), F.col("doc"))
    return tf.groupBy("word").agg(F.sort_array(F.collect_list(keyed)).alias("keyed")).select(
        "word",
        F.transform(
            "keyed", lambda p: F.struct(p["doc"].alias("doc"), (-p["neg_tf"]).alias("tf"))
        ).alias("postings"),
    )


def format_postings(index: DataFrame) -> DataFrame:
    """``word, postings_text``: ``doc->tf`` entries, each followed by a tab, the last one too."""
    text = F.array_join(
        F.transform(
            "postings", lambda p: F.concat(p["doc"], F.lit("->"), p["tf"].cast("string"), F.lit("\t"))
        ),
        "",
    )
    return index.withColumn("postings_text", text).drop("postings")


def posting_positions(postings: DataFrame, key: str = "word", weight: str = "tf") -> DataFrame:
    """``postings`` with ``pos``: each document's place among those of its key, from 1.

    The largest weight comes first, ties in byte order of the document. All rows are sorted by
    range, so a word that most documents hold is spread over many tasks; each range numbers its own
    rows, and the rows of the same key in earlier ranges are added. The ranges are checkpointed,
    because sorting anew could cut them elsewhere.
    """
    order = [F.col(weight).desc(), F.col("doc").asc()]
    ranges = postings.repartitionByRange(F.col(key).asc(), *order).withColumn("range", F.spark_partition_id())
    ranges = ranges.checkpoint(eager=True)
    earlier = Window.partitionBy(key).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranges.groupBy("range", key)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("range", key, F.coalesce(F.sum("n_rows").over(earlier), F.lit(0)).alias("n_before"))
    )
    place = F.row_number().over(Window.partitionBy("range", key).orderBy(*order))
    return (
        ranges.withColumn("place", place)
        .join(offsets, ["range", key])
        .select(*postings.columns, (F.col("place") + F.col("n_before")).alias("pos"))
    )


def search_postings(tf: DataFrame, words: Iterable[str]) -> DataFrame:
    """Postings of the given query words, matched exactly; repeated query words count once.

    The query list is a parameter of bounded size, so it is broadcast; only the postings of the
    requested words are ranked.
    """
    spark = tf.sparkSession
    wanted = spark.createDataFrame([(w,) for w in dict.fromkeys(words)], "word string")
    return posting_positions(tf.join(F.broadcast(wanted), "word", "left_semi")).select(
        "word", "doc", "tf", F.col("pos").cast("int").alias("pos")
    )


def search_documents(tf: DataFrame, queries: Iterable[str]) -> DataFrame:
    """``query, doc, hits, pos``: the documents that hold every word of a query text.

    A query is cut into words as a corpus line is; its empty words are ignored and repeated words
    count once. ``hits`` adds up the occurrences of its words, and ``pos`` orders by them.
    """
    spark = tf.sparkSession
    texts = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
    words = F.array_distinct(F.filter(index_words("query"), lambda w: w != F.lit("")))
    wanted = texts.select("query", words.alias("words")).select(
        "query", F.size("words").alias("n_words"), F.explode("words").alias("word")
    )
    found = (
        tf.join(F.broadcast(wanted), "word")
        .groupBy("query", "n_words", "doc")
        .agg(F.count(F.lit(1)).alias("n_found"), F.sum("tf").alias("hits"))
        .where(F.col("n_found") == F.col("n_words"))
    )
    return posting_positions(found.select("query", "doc", "hits"), key="query", weight="hits")


def postings_chunks(tf: DataFrame, chunk_size: int) -> DataFrame:
    """``word, chunk_no, postings``: each word's posting list in pieces of ``chunk_size`` documents."""
    chunk_no = F.ceil(F.col("pos") / F.lit(chunk_size)).cast("bigint")
    return (
        posting_positions(tf)
        .groupBy("word", chunk_no.alias("chunk_no"))
        .agg(F.sort_array(F.collect_list(F.struct("pos", "doc", "tf"))).alias("placed"))
        .select(
            "word",
            "chunk_no",
            F.transform("placed", lambda p: F.struct(p["doc"].alias("doc"), p["tf"].alias("tf"))).alias("postings"),
        )
    )


def repeated_base_names(listing: DataFrame) -> DataFrame:
    """``doc, n_files, n_unreadable``: base names held by at least two distinct paths.

    Works on the raw listing: copies of a path are identical, so a distinct over the narrow
    ``(path, file_name, unreadable)`` rows removes them without shuffling any body.
    """
    narrow = listing.select(
        "path", "file_name", F.col("body").isNull().alias("unreadable")
    ).distinct()
    return (
        narrow.groupBy(F.col("file_name").alias("doc"))
        .agg(F.count(F.lit(1)).alias("n_files"), F.count_if("unreadable").alias("n_unreadable"))
        .where(F.col("n_files") >= 2)
    )
