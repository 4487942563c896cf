"""Incremental word counts and term frequencies over a stream of arriving corpus files.

The corpus listing is read as a file stream. A path that arrives again is dropped by a
streaming de-duplication on ``path``, whose state holds only the keys; the checkpoint folder
makes it survive restarts, so no file is counted twice. The new files of each micro-batch are
counted on their own, and their counts are written to their own ``epoch=<n>`` folder, replaced if
the epoch is replayed, so the sink is idempotent; the current result is the sum of every key's
counts across epochs. No task holds counts of earlier batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import text as ops
from quarry.session import work_folder

CORPUS_TABLE = "doc_files"


def _changelog_sink(output: str, count: Callable[[DataFrame], DataFrame]):
    def write(batch: DataFrame, epoch_id: int) -> None:
        count(batch).write.mode("overwrite").parquet(f"{output.rstrip('/')}/epoch={epoch_id}")

    return write


def file_stream(
    spark: SparkSession, source: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files arriving in folder ``source`` (names matching ``pattern``) as a stream."""
    schema = spark.read.option("pathGlobFilter", pattern).parquet(source).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def table_files(folder: str, name: str) -> str:
    """A table of a table folder as a stream source: written as a glob it may be file or folder."""
    return f"{folder.rstrip('/')}/{name}.[p]arquet"


def corpus_stream(
    spark: SparkSession, source: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """The corpus listing as a stream, one row per distinct path (later copies are dropped)."""
    files = file_stream(spark, source, pattern, max_files_per_trigger)
    return files.select("path", "file_name", "body").dropDuplicates(["path"])


def _run(files: DataFrame, count: Callable[[DataFrame], DataFrame], checkpoint: str, output: str) -> None:
    query = (
        files.writeStream.outputMode("append")
        .foreachBatch(_changelog_sink(output, count))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_values(spark: SparkSession, output: str, keys: list[str], value: str) -> DataFrame:
    """The current value of every key in a changelog folder: the sum of its epochs' counts.

    An epoch holds every key once, so a changelog of a single epoch is returned as it is.
    """
    log = spark.read.parquet(output)
    oldest, newest = log.agg(F.min("epoch"), F.max("epoch")).first()
    if oldest == newest:
        return log.select(*keys, value)
    return log.groupBy(*keys).agg(F.sum(value).alias(value))


def stream_word_counts(
    spark: SparkSession, source: str, checkpoint: str, output: str, pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every file available under ``source`` and return the current ``word, n``."""
    files = corpus_stream(spark, source, pattern, max_files_per_trigger)
    _run(files, lambda new: ops.count_tokens(ops.whitespace_tokens(new)), checkpoint, output)
    return latest_values(spark, output, ["word"], "n")


def stream_term_frequency(
    spark: SparkSession, source: str, checkpoint: str, output: str, pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every file available under ``source`` and return the current ``word, doc, tf``."""
    files = corpus_stream(spark, source, pattern, max_files_per_trigger)
    _run(files, lambda new: ops.term_frequency(ops.index_tokens(new)), checkpoint, output)
    return latest_values(spark, output, ["word", "doc"], "tf")


def streaming_word_count_from(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the corpus table of a table folder through the word counts, in a new work folder."""
    work = work_folder(spark, "stream-word-count")
    return stream_word_counts(
        spark, table_files(folder, CORPUS_TABLE), f"{work}/checkpoint", f"{work}/counts"
    )


def streaming_inverted_index_from(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the corpus table of a table folder through the term frequencies."""
    work = work_folder(spark, "stream-term-frequency")
    return stream_term_frequency(
        spark, table_files(folder, CORPUS_TABLE), f"{work}/checkpoint", f"{work}/tf"
    )
