"""Streamed counts: restarts, repeated paths and the changelog of counts."""

from __future__ import annotations

import os

from quarry.streaming.corpus import latest_values, stream_term_frequency

FILES = "path string, file_name string, body string"


def arrive(spark, source: str, name: str, rows: list[tuple]) -> None:
    """Add one Parquet file with listed corpus files to the folder of arriving files."""
    spark.createDataFrame(rows, FILES).coalesce(1).write.parquet(f"{source}-{name}")
    (part,) = [f for f in os.listdir(f"{source}-{name}") if f.endswith(".parquet")]
    os.makedirs(source, exist_ok=True)
    os.link(f"{source}-{name}/{part}", f"{source}/{name}.parquet")


def test_counts_continue_after_a_restart(spark, scratch):
    source, checkpoint, output = f"{scratch}/in", f"{scratch}/checkpoint", f"{scratch}/tf"
    arrive(spark, source, "one", [("/a/x", "x", "cat, cat\n\nhat"), ("/a/x", "x", "cat, cat\n\nhat"), ("/a/n", "n", None)])
    first = stream_term_frequency(spark, source, checkpoint, output)
    assert sorted(map(tuple, first.collect())) == [("", "x", 1), ("cat", "x", 2), ("hat", "x", 1)]
    # a known path again, another file of a known document, and a document without a name
    arrive(spark, source, "two", [("/a/x", "x", "cat, cat\n\nhat"), ("/b/x", "x", "cat dog"), ("/b/y", None, "cat")])
    second = sorted(map(tuple, stream_term_frequency(spark, source, checkpoint, output).collect()), key=str)
    assert second == sorted(
        [("", "x", 1), ("cat", "x", 3), ("dog", "x", 1), ("hat", "x", 1), ("cat", None, 1)], key=str
    )
    assert os.listdir(f"{checkpoint}/state") == ["0"]  # the known paths; counts are not kept in memory


def test_changelog_of_one_epoch_is_not_shuffled(spark, scratch):
    counts = spark.createDataFrame([("a", 1), (None, 2)], "word string, n bigint")
    counts.write.parquet(f"{scratch}/log/epoch=0")
    one = latest_values(spark, f"{scratch}/log", ["word"], "n")
    assert "Exchange" not in one._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, one.collect()), key=str) == sorted([("a", 1), (None, 2)], key=str)
