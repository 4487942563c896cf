"""Plain-text sinks and sources: ``key TAB value`` output folders and line files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or folder as lines: one row per line in column ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def write_lines_sorted(df: DataFrame, line: Column, key: str | list[str], path: str) -> None:
    """Replace folder ``path`` with the text lines ``line``, ordered by the column or columns ``key``.

    The global sort is range-partitioned, so part files taken in name order give the lines in
    UTF-8 byte order of the key without funnelling the output through one task.
    """
    keys = F.struct(key) if isinstance(key, str) else F.struct(*key)
    df.select(keys.alias("_key"), line.alias("_line")).orderBy("_key").select("_line").write.mode(
        "overwrite"
    ).text(path)


def write_key_value(df: DataFrame, key: str, value: str | Column, path: str) -> None:
    """Replace folder ``path`` with ``key TAB value`` lines in key order (no quoting)."""
    v = F.col(value) if isinstance(value, str) else value
    write_lines_sorted(df, F.concat(F.col(key), F.lit("\t"), v.cast("string")), key, path)
