"""Near-duplicate documents by circulant MinHash and exact Jaccard verification.

A document is the set of its distinct word shingles. Two fixed permutations of the 32-bit numbers
give every signature coordinate: the first places the shingles on a circle, and coordinate k is
the smallest value that the second, turned by k places, has there. Texts with equal sets form one
class, and only one member of each class is compared with others.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from quarry.llm.components import connected_components
from quarry.llm.tables import stored
from quarry.llm.word_hashes import mix, windows, word_hashes

#: Coordinates in a band.
ROWS = 4


def band_count(percent: int) -> int:
    """Bands with which a pair of that similarity shares none only once in 130,000 pairs.

    That is the rate of 16 bands at 85 %; less similar pairs need more bands.
    """
    if percent >= 100:
        return 1
    return math.ceil(16 * math.log(1 - 0.85**ROWS) / math.log(1 - (percent / 100) ** ROWS))


SKETCH = StructType(
    [
        StructField("n_shingles", LongType()),
        StructField("set_a", LongType()),
        StructField("set_b", LongType()),
        StructField("bands", ArrayType(LongType())),
    ]
)


def shingle_set(text: str, size: int = 3) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; a shorter text is one shingle as a whole."""
    words = word_hashes(np.frombuffer(text.encode(), np.uint8), fold_case=True)
    return np.unique(windows(words, min(size, len(words)))) if len(words) else words


def _permuted(x: np.ndarray) -> np.ndarray:
    """A permutation of the 32-bit numbers."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x85EBCA6B)
    x = (x ^ (x >> np.uint32(13))) * np.uint32(0xC2B2AE35)
    return x ^ (x >> np.uint32(16))


def signature(shingles: np.ndarray, bands: int) -> np.ndarray:
    """The circulant MinHash coordinates of a set."""
    places = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
    turns = np.arange(bands * ROWS, dtype=np.uint32)[:, None]
    lowest = np.full(bands * ROWS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(places), 4096):
        np.minimum(lowest, _permuted(places[at : at + 4096] - turns).min(axis=1), out=lowest)
    return lowest


def _sketch(text: str, size: int, bands: int) -> tuple[int, int, int, np.ndarray]:
    """Set size, two sums that identify the set, and one number per band."""
    shingles = shingle_set(text, size)
    sums = [int(mix(shingles + np.uint64(c)).sum(dtype=np.uint64).astype(np.int64)) for c in (1, 2)]
    return len(shingles), *sums, signature(shingles, bands).astype("<u2").view("<i8")


def _sketches(docs: DataFrame, size: int, n_bands: int) -> DataFrame:
    """``doc_id`` and the sketch of every text."""

    @F.arrow_udf(SKETCH)
    def sketch(texts: pa.Array) -> pa.Array:
        rows = [_sketch(text.as_py() or "", size, n_bands) for text in texts]
        sizes, a, b, bands = zip(*rows) if rows else ((), (), (), ())
        ends = pa.array(np.arange(0, n_bands * len(rows) + 1, n_bands), pa.int32())
        flat = pa.array(np.concatenate(bands) if rows else [], pa.int64())
        columns = [*(pa.array(c, pa.int64()) for c in (sizes, a, b)), pa.ListArray.from_arrays(ends, flat)]
        return pa.StructArray.from_arrays(columns, SKETCH.names)

    return docs.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*")


def _memberships(classes: DataFrame) -> DataFrame:
    """``rep, n_shingles, bucket`` with the bucket's ``blocks`` and ``anchors``.

    Representatives that agree in a band share a bucket; of buckets with the same members one is
    enough. A bucket is cut into blocks of bounded size; its anchors are two of its members.
    """
    members = classes.select(
        F.col("rep"), "n_shingles", F.posexplode("bands").alias("band", "value")
    ).select("rep", "n_shingles", F.xxhash64("band", "value").alias("bucket"))
    buckets = (
        members.groupBy("bucket")
        .agg(
            F.count("*").alias("n"),
            F.bit_xor(F.xxhash64("rep")).alias("who"),
            F.min("rep").alias("first"),
            F.max("rep").alias("last"),
            F.sum("n_shingles").alias("shingles"),
        )
        .filter("n > 1")
        .groupBy("n", "who", "first", "last", "shingles")
        .agg(F.min("bucket").alias("bucket"))
    )
    anchors = F.array("first", "last").alias("anchors")
    return members.join(buckets.select("bucket", _blocks("n", "shingles").alias("blocks"), anchors), "bucket")


def _blocks(texts: str, shingles: str) -> Column:
    """Blocks of bounded size for that many texts and shingles."""
    return F.ceil(F.greatest(F.col(texts) / BLOCK_TEXTS, F.col(shingles) / BLOCK_SHINGLES)).cast("int")


def _block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("rep"), F.col(blocks)).cast("int")


def _tasks(memberships: DataFrame, tasks: Column) -> DataFrame:
    """``doc_id, tasks``: all comparisons that each class representative takes part in."""
    return memberships.groupBy(F.col("rep").alias("doc_id")).agg(F.flatten(F.collect_list(tasks)).alias("tasks"))


def _first_comparisons(memberships: DataFrame) -> DataFrame:
    """Every block of a bucket is compared within itself and with the bucket's anchors."""
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    blocks = F.when(F.array_contains("anchors", F.col("rep")), everywhere).otherwise(F.array(_block("blocks")))
    return _tasks(memberships, F.transform(blocks, lambda block: F.xxhash64("bucket", block)))


def _last_comparisons(memberships: DataFrame, components: DataFrame) -> DataFrame:
    """What the first comparisons left open: members of one bucket that no links join yet.

    Members outside the bucket's largest component meet all members, block by block. A bucket of
    near copies has few of them or none, so its work grows with its size and not with its square.
    """
    large = memberships.filter("blocks > 1").join(components.withColumnRenamed("node", "rep"), "rep", "left")
    large = large.withColumn("component", F.coalesce("component", "rep"))
    sizes = large.groupBy("bucket", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    largest = F.max(F.struct("n", "shingles", "component"))
    apart = (
        sizes.groupBy("bucket")
        .agg(F.sum("n").alias("n"), F.sum("shingles").alias("shingles"), largest.alias("largest"))
        .select(
            "bucket",
            F.col("largest.component").alias("largest"),
            (F.col("n") - F.col("largest.n")).alias("n"),
            (F.col("shingles") - F.col("largest.shingles")).alias("shingles"),
        )
        .filter("n > 0")
        .select("bucket", "largest", _blocks("n", "shingles").alias("others"))
    )

    def task(block: Column, other: Column) -> Column:
        return F.xxhash64("bucket", block, other)

    with_others = F.transform(F.sequence(F.lit(0), F.col("others") - 1), lambda j: task(_block("blocks"), j))
    with_all = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: task(i, _block("others")))
    outside = F.col("component") != F.col("largest")
    return _tasks(
        large.join(apart, "bucket"),
        F.when(outside, F.array_union(with_others, with_all)).otherwise(with_others),
    )


#: Texts and shingles in a block; two blocks fit in a task's memory.
BLOCK_TEXTS, BLOCK_SHINGLES = 1000, 2_000_000


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements every two sets have in common."""
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, element, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(times > 1) - 1
    repeated = times[element] > 1
    owner, element = owner[repeated], column[element[repeated]]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    shared = np.zeros((len(sets), len(sets)), np.float64)
    width = 4096
    for at in range(0, int(element[-1]) + 1 if len(element) else 0, width):
        low, high = np.searchsorted(element, [at, at + width])
        present = np.zeros((len(sets), width), np.float32)
        present[owner[low:high], element[low:high] - at] = 1
        shared += present @ present.T
    shared[np.diag_indices(len(sets))] = [len(s) for s in sets]
    return shared.astype(np.int64)


def _linker(percent: int):
    """Link each text of a task to the smallest id its exact links lead to within the task."""

    def link(rows: pa.Table) -> pa.Table:
        ids = rows["doc_id"].to_numpy()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in rows["shingles"]]
        order = np.argsort(ids)
        ids, sets = ids[order], [sets[i] for i in order]
        shared = _shared(sets)
        sizes = np.array([len(s) for s in sets])
        linked = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
        lowest = np.arange(len(ids))
        while True:
            reached = np.where(linked, lowest, len(ids)).min(axis=1)
            reached = np.minimum(lowest, reached[reached])
            if (reached == lowest).all():
                break
            lowest = reached
        moved = lowest != np.arange(len(ids))
        return pa.table({"a": ids[lowest[moved]], "b": ids[moved]})

    return link


def near_duplicate_classes(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document.

    Two documents (``doc_id``, ``text``) are linked if their shingle sets share at least
    ``percent`` in a hundred of their union; A-Z counts as a-z. ``component_id`` is the smallest
    id that links lead to, and ``kept`` marks that document. Texts without words (null, empty,
    white space) are linked with nothing. Repeated rows are copies of each other. A row without an
    id takes the component of its class, is its own if no member has an id, and is kept only then.
    Other columns are ignored.
    """
    n_bands = band_count(percent)
    sketches = stored(_sketches(docs, shingle_words, n_bands), "sketches")
    same = ["set_a", "set_b", "n_shingles"]
    bands = [F.min(F.col("bands")[i]).alias(f"band_{i}") for i in range(n_bands)]
    classes = sketches.filter("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("rep"), *bands)
    classes = classes.filter("rep is not null")
    classes = classes.select(*same, "rep", F.array(*(f"band_{i}" for i in range(n_bands))).alias("bands"))
    classes = stored(classes, "text-classes")

    @F.arrow_udf("binary")
    def shingles(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_set(t.as_py() or "", shingle_words).tobytes() for t in texts], pa.binary())

    def links(comparisons: DataFrame) -> DataFrame:
        compared = (
            docs.select("doc_id", "text")
            .join(comparisons, "doc_id")
            .select("doc_id", shingles("text").alias("shingles"), "tasks")
            .select("doc_id", "shingles", F.explode("tasks").alias("task"))
        )
        return compared.groupBy("task").applyInArrow(_linker(percent), "a long, b long")

    memberships = stored(_memberships(classes), "memberships")
    # One plan at every size: the share of texts that are compared does not shrink with the corpus.
    first = stored(_first_comparisons(memberships), "comparisons").hint("merge")
    found = connected_components(links(first))
    last = stored(_last_comparisons(memberships, found), "last-comparisons")
    if not last.isEmpty():
        joined = found.select(F.col("component").alias("a"), F.col("node").alias("b"))
        found = connected_components(joined.union(links(last)))
    found = found.withColumnRenamed("node", "rep")
    classes = classes.select(*same, "rep").join(found, "rep", "left")
    classes = classes.select(*same, F.coalesce("component", "rep").alias("component"))
    component = F.coalesce("component", "doc_id")
    return sketches.join(classes, same, "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"),
    )


def keep_one_of_each_class(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of every class of near duplicates, columns unchanged.

    Of rows that repeat id and text one stays. Rows without an id and texts without words stay.
    """
    classes = near_duplicate_classes(docs, shingle_words, percent).select("doc_id", "kept")
    classes = stored(classes.filter("doc_id is not null"), "duplicates")
    dropped = classes.filter(~F.col("kept")).select("doc_id")
    repeated = stored(classes.groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated-ids")
    once = docs.join(repeated, "doc_id", "left_anti").join(dropped.hint("merge"), "doc_id", "left_anti")
    several = docs.join(repeated, "doc_id", "left_semi").join(dropped, "doc_id", "left_anti")
    return once.union(several.dropDuplicates(["doc_id", "text"])).select(*docs.columns)
