"""Exact search for the vectors with the largest inner products, on bit-sliced columns.

A block of vectors is held as bitmaps: one for every binary digit of every dimension, with a bit for
each vector. The products with a query are added up on whole bitmaps, which gives the digits of all
scores at once, and the best rows are narrowed down from the highest digit to the lowest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a block, and queries that one task answers on it.
BLOCK_VECTORS, BLOCK_QUERIES = 32_768, 1_024


def _bitmap(rows: np.ndarray) -> np.ndarray:
    """Bitmaps of 0/1 rows, in 64-bit words."""
    packed = np.packbits(rows, axis=-1, bitorder="little")
    padded = np.zeros((*packed.shape[:-1], -(-packed.shape[-1] // 8) * 8), np.uint8)
    padded[..., : packed.shape[-1]] = packed
    return padded.view(np.uint64)


def _places(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def add_bitmaps(weights: list[np.ndarray], words: int) -> list[np.ndarray]:
    """The binary digits, lowest first, of sums of bits: ``weights[w]`` holds bitmaps worth 2**w each.

    Three bitmaps of a weight become one of it and one carried to the next.
    """
    digits, carried, place = [], [], 0
    while place < len(weights) or carried:
        rows = np.concatenate([*weights[place : place + 1], *carried, np.empty((0, words), np.uint64)])
        carried = []
        while len(rows) > 1:
            third = len(rows) // 3
            if not third:
                carried.append(rows[:1] & rows[1:])
                rows = rows[:1] ^ rows[1:]
                continue
            a, b, c = rows[: 3 * third].reshape(3, third, words)
            either = a ^ b
            carried.append((a & b) | (either & c))
            rows = np.concatenate([either ^ c, rows[3 * third :]])
        digits.append(rows[0] if len(rows) else np.zeros(words, np.uint64))
        place += 1
    return digits


class SlicedBlock:
    """Whole-number vectors, ordered by their ids, as one bitmap for every digit and dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        shifted = self.vectors - self.vectors.min(initial=0)
        self.n_digits = int(shifted.max(initial=0)).bit_length()
        self.all = _bitmap(np.ones(len(ids), np.uint8))
        digits = [_bitmap(((shifted >> digit) & 1).astype(np.uint8).T) for digit in range(self.n_digits)]
        plain = np.stack(digits) if digits else np.empty((0, vectors.shape[1], len(self.all)), np.uint64)
        # A negative factor counts how far a number is from the largest: the opposite digits.
        self.digits = np.stack([plain, ~plain & self.all])

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors without the query's own, ties to smaller ids."""
        size, sign = np.abs(query), (query < 0).astype(int)
        weights = []
        for weight in range(self.n_digits + int(size.max(initial=0)).bit_length()):
            found = []
            for digit in range(min(weight + 1, self.n_digits)):
                dims = np.flatnonzero((size >> (weight - digit)) & 1)
                found.append(self.digits[sign[dims], digit, dims])
            weights.append(np.concatenate(found) if found else np.empty((0, len(self.all)), np.uint64))
        own = np.searchsorted(self.ids, [query_id, query_id + 1])
        level = self.all.copy()
        if own[0] < own[1]:
            mask = np.zeros(len(self.ids), np.uint8)
            mask[own[0] : own[1]] = 1
            level &= ~_bitmap(mask)
        above, n_above = np.zeros_like(level), 0
        for digit in reversed(add_bitmaps(weights, len(level))):
            higher = level & digit
            n = int(np.bitwise_count(higher).sum())
            if n_above + n <= k:
                above, n_above, level = above | higher, n_above + n, level & ~digit
            else:
                level = higher
        # All rows left at the boundary have the same score, and are ordered by id.
        rows = np.concatenate([_places(above), _places(level)[: k - n_above]])
        return self.ids[rows], self.vectors[rows] @ query


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return flat.reshape(len(column), -1)


def largest_products(vectors: DataFrame, is_query, k: int = 20, scale: int = 64) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the largest inner products.

    ``vectors`` has ``vec_id`` and ``embedding``; rows for which the column ``is_query`` holds are
    compared with all others. Entries are multiplied by ``scale`` and rounded down first, so scores
    are whole and exact as long as they fit a long. Ties go to the smaller id.

    Null ids and vectors and those with null or non-finite entries take no part. Vectors are only
    compared with those of equal length; empty ones score 0. Rows with the query's own id are left
    out, repeated rows of other ids are all found, and a repeated query is answered once. An empty
    table gives no rows; other columns are ignored.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    whole = F.transform(vector, lambda c: F.floor(c * scale)).alias("x")
    rows = vectors.where(usable & F.col("vec_id").isNotNull())
    rows = rows.select("vec_id", F.coalesce(is_query, F.lit(False)).alias("asks"), F.size(vector).alias("size"), whole)
    # One row per length of vectors.
    blocks = rows.groupBy("size").agg(
        F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"),
        F.ceil(F.count_if("asks") / BLOCK_QUERIES).cast("int").alias("query_blocks"),
    )
    placed = rows.join(blocks.where("query_blocks > 0"), "size")

    def dealt(own: str, others: str) -> list:
        """A row's own block and all blocks of the other kind that it meets."""
        return [
            F.pmod(F.xxhash64("vec_id"), F.col(f"{own}s")).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(f"{others}s") - 1)).alias(others),
        ]

    task = ["size", "block", "query_block"]
    index = placed.select("size", *dealt("block", "query_block"), "vec_id", "x")
    asked = placed.where("asks").dropDuplicates(["vec_id"]).select("size", *dealt("query_block", "block"), "vec_id", "x")
    asked = asked.toDF(*asked.columns)  # columns of its own, since both sides come from one table

    def search(found: pa.Table, queries: pa.Table) -> pa.Table:
        answers = []
        if len(found) and len(queries):
            block = SlicedBlock(found["vec_id"].to_numpy(), _matrix(found["x"]))
            for query_id, query in zip(queries["vec_id"].to_numpy(), _matrix(queries["x"])):
                ids, scores = block.best(query_id, query, k)
                answers.append((np.full(len(ids), query_id), ids, scores))
        columns = map(np.concatenate, zip(*answers)) if answers else [np.empty(0, np.int64)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    best = index.groupBy(*task).cogroup(asked.groupBy(*task)).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
