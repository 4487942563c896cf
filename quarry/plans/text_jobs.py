"""Word counting and the inverted index over a corpus table.

Each ``*_from(spark, folder)`` function reads the corpus listing ``doc_files`` from a folder of
Parquet tables and returns one result DataFrame. The two publishing jobs also write their
text output folders.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import text as ops
from quarry.session import work_folder
from quarry.sources.corpus import CORPUS_COLUMNS, read_doc_files, with_possible_match
from quarry.sources.tables import read_table, table_path
from quarry.sources.text_io import write_key_value, write_lines_sorted

CORPUS_TABLE = "doc_files"

# Query words looked up by ``search_postings_from`` when none are given: common words of several
# scripts, one in another case, the empty word the index keeps, and a word that never occurs.
DEFAULT_QUERY_WORDS = ("pe", "Pe", "теворажи", "火鳥雲川", "Tor", "", "no-such-word")

# Query texts that ``document_search_from`` answers when none are given: several words, one word,
# punctuation and repeated words, no word at all, and a word that never occurs.
DEFAULT_QUERY_TEXTS = ("pe Tor", "Tor pe", "manan", "pe, pe manan Tor.", " ", "pe no-such-word")
CHUNK_SIZE = 1000

# Characters from which a document is counted before it is shuffled: longer texts repeat most of their words.
LONG_DOCUMENT = 100_000
# Bits of the bitmap that tells apart short documents: 1 MiB.
LONG_DOCUMENT_BITS = 1 << 23


def corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus of a table folder, one row per distinct path."""
    return read_doc_files(spark, table_path(folder, CORPUS_TABLE))


# ---------------------------------------------------------------------------- word count


def word_counts(files: DataFrame) -> DataFrame:
    """``word, n`` over a corpus."""
    return ops.count_tokens(ops.whitespace_tokens(files))


def word_count_job(files: DataFrame, output: str) -> DataFrame:
    """Count every token and replace ``output`` with ``word TAB n`` lines in word order.

    Returns the counts read back from the published folder, so callers see exactly what was
    written without counting twice. Tokens never hold a line end, so the round trip is exact.
    """
    counts = word_counts(files)
    write_key_value(counts, "word", "n", output)
    published = files.sparkSession.read.text(output)
    parts = F.split(F.col("value"), "\t", 2)
    return published.select(parts[0].alias("word"), parts[1].cast("bigint").alias("n"))


def word_count_job_from(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Run the word-count job on a table folder; output defaults to a new work folder."""
    return word_count_job(corpus(spark, folder), output or work_folder(spark, "word-count"))


def whitespace_tokens_from(spark: SparkSession, folder: str) -> DataFrame:
    return ops.whitespace_tokens(corpus(spark, folder))


def word_count_per_document_from(spark: SparkSession, folder: str) -> DataFrame:
    return ops.count_tokens_per_document(ops.whitespace_tokens(corpus(spark, folder))).select(
        "doc", "word", "n"
    )


# ---------------------------------------------------------------------------- index


def index_term_frequency(files: DataFrame) -> DataFrame:
    """``word, doc, tf`` under the index tokenizer."""
    return ops.term_frequency(ops.index_tokens(files))


def whole_term_frequency(files: DataFrame, long_document: int = LONG_DOCUMENT) -> DataFrame:
    """``word, doc, tf`` as ``index_term_frequency`` gives it, for jobs that keep every word.

    The text of a short document takes less room than a row for each of its words, so short documents
    are brought together as text and counted there. Long documents, also those that pool many files,
    are counted where they are read, so no task receives the whole of one. The bitmap may take a
    short document for a long one, but always does so for all of its files.
    """
    length = files.groupBy("file_name").agg(F.sum(F.length("body")).alias("length"))
    marked = with_possible_match(
        files, length.where(F.col("length") > long_document), "file_name", LONG_DOCUMENT_BITS
    )
    short = marked.where(~F.col("possible_match")).select(*CORPUS_COLUMNS)
    long = marked.where(F.col("possible_match")).select(*CORPUS_COLUMNS)
    # Text grows when it is cut into words, so it is spread over more tasks than its size asks for.
    n_tasks = 2 * int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return index_term_frequency(short.repartition(n_tasks, "file_name")).unionByName(index_term_frequency(long))


def inverted_index(files: DataFrame) -> DataFrame:
    """``word, postings`` with postings most frequent first."""
    return ops.collect_postings(whole_term_frequency(files))


def inverted_index_job(files: DataFrame, output: str) -> DataFrame:
    """Build the index and replace ``output`` with ``word TAB doc->tf TAB ...`` lines in word order.

    The index is checkpointed once and feeds both the published folder and the returned
    DataFrame, so the corpus is tokenized a single time.
    """
    index = inverted_index(files).checkpoint(eager=True)
    formatted = ops.format_postings(index)
    write_lines_sorted(
        formatted, F.concat(F.col("word"), F.lit("\t"), F.col("postings_text")), "word", output
    )
    return index


def inverted_index_job_from(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    return inverted_index_job(corpus(spark, folder), output or work_folder(spark, "inverted-index"))


def read_documents_from(spark: SparkSession, folder: str) -> DataFrame:
    return ops.document_lines(corpus(spark, folder))


def index_tokens_from(spark: SparkSession, folder: str) -> DataFrame:
    return ops.index_tokens(corpus(spark, folder))


def term_frequency_from(spark: SparkSession, folder: str) -> DataFrame:
    return whole_term_frequency(corpus(spark, folder))


def document_frequency_from(spark: SparkSession, folder: str) -> DataFrame:
    return ops.document_frequency(index_term_frequency(corpus(spark, folder)))


def search_postings_from(
    spark: SparkSession, folder: str, words: Iterable[str] = DEFAULT_QUERY_WORDS
) -> DataFrame:
    return ops.search_postings(index_term_frequency(corpus(spark, folder)), words)


def document_search_from(
    spark: SparkSession, folder: str, queries: Iterable[str] = DEFAULT_QUERY_TEXTS
) -> DataFrame:
    return ops.search_documents(index_term_frequency(corpus(spark, folder)), queries)


def postings_chunks_job(files: DataFrame, output: str, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Publish the index in posting lists of bounded length, one text line for each.

    Unlike ``inverted_index_job``, no row, line or task grows with the documents that hold a word.
    """
    chunks = ops.postings_chunks(index_term_frequency(files), chunk_size).checkpoint(eager=True)
    line = F.concat(F.col("word"), F.lit("\t"), F.col("postings_text"))
    write_lines_sorted(ops.format_postings(chunks), line, ["word", "chunk_no"], output)
    return chunks


def postings_chunks_from(
    spark: SparkSession, folder: str, output: str | None = None, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    return postings_chunks_job(corpus(spark, folder), output or work_folder(spark, "postings-chunks"), chunk_size)


def duplicate_base_names_from(spark: SparkSession, folder: str) -> DataFrame:
    listing = read_table(spark, folder, CORPUS_TABLE)
    return ops.repeated_base_names(listing)


# ---------------------------------------------------------------------------- estimates


def approx_distinct_words_from(spark: SparkSession, folder: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct tokens (standard error ``rsd``).

    Each task keeps one fixed-size sketch, so the estimate costs no shuffle of words.
    """
    tokens = ops.whitespace_tokens(corpus(spark, folder))
    return tokens.agg(F.approx_count_distinct("word", rsd).cast("double").alias("n_words_est"))


def top_words_from(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens with their counts.

    The counts are exact (map-side combined, then a distributed top-k that keeps ``k`` rows
    per task), which satisfies any error bound on the estimate; ties go to the smaller word.
    """
    counts = word_counts(corpus(spark, folder))
    return counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k).select(
        "word", F.col("n").alias("n_est")
    )
