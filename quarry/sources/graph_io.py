"""Link files and rank snapshots: parsing their tab-separated lines and writing rounds.

Adjacency line: ``page TAB link TAB link ...``. Snapshot line: ``page TAB rank TAB link ...``.
Empty fields (doubled or trailing tabs) are not links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A readable rank: plain or exponent decimal, e.g. 0.25, -3, .5, 1.5E-3 (no comma decimals).
RANK_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _fields(line: Column) -> Column:
    return F.split(line, "\t", -1)


def _non_empty(values: Column) -> Column:
    return F.filter(values, lambda x: x != F.lit(""))


def parse_adjacency_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row per line: ``page`` (text before the first tab; '' for a blank line) and ``links``."""
    f = _fields(F.col(line))
    return lines.select(
        F.get(f, 0).alias("page"), _non_empty(F.slice(f, 2, F.greatest(F.size(f) - 1, F.lit(0)))).alias("links")
    )


def read_adjacency(lines: DataFrame) -> DataFrame:
    """One row per distinct page: all links of all its lines (repeats kept) and its line count.

    The links form a multiset; they are returned sorted so the result does not depend on the
    order in which lines reach the aggregation.
    """
    return parse_adjacency_lines(lines).groupBy("page").agg(
        F.array_sort(F.flatten(F.collect_list("links"))).alias("links"), F.count(F.lit(1)).alias("n_lines")
    )


def parse_rank_lines(snapshots: DataFrame) -> DataFrame:
    """Every snapshot line with ``round_no, page, rank_text, rank, links`` (``rank`` null if unreadable)."""
    f = _fields(F.col("line"))
    rank_text = F.get(f, 1)
    number = F.when(rank_text.rlike(RANK_PATTERN), rank_text.try_cast("double"))
    finite = F.when(~F.isnan(number) & (F.abs(number) != F.lit(float("inf"))), number)
    return snapshots.select(
        "round_no",
        F.get(f, 0).alias("page"),
        rank_text.alias("rank_text"),
        finite.alias("rank"),
        _non_empty(F.slice(f, 3, F.greatest(F.size(f) - 2, F.lit(0)))).alias("links"),
    )


def read_rank_state(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split snapshot lines into typed state rows and the count of unreadable lines per round.

    Returns ``(state, rejected)``: ``state(round_no, page, rank, links)``, one row per readable
    line, never merged; ``rejected(round_no, n_unreadable)``.
    """
    parsed = parse_rank_lines(snapshots)
    state = parsed.where(F.col("rank").isNotNull()).select("round_no", "page", "rank", "links")
    rejected = (
        parsed.where(F.col("rank").isNull())
        .groupBy("round_no")
        .agg(F.count(F.lit(1)).alias("n_unreadable"))
    )
    return state, rejected


def rank_state_lines(state: DataFrame) -> DataFrame:
    """``page TAB rank TAB link ...`` text of a state ``(page, rank, links)``."""
    text = F.concat_ws("\t", F.col("page"), F.col("rank").cast("string"), F.col("links"))
    return state.select(text.alias("value"))


def write_rank_state(state: DataFrame, folder: str, round_no: int) -> str:
    """Save one round as gzipped text lines under ``<folder>/part<round_no>``; other rounds stay untouched."""
    path = f"{folder.rstrip('/')}/part{round_no}"
    rank_state_lines(state).write.mode("overwrite").text(path, compression="gzip")
    return path
