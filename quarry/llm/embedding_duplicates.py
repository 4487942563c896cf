"""Near-duplicate vectors found in per-shard neighbour graphs, with exact cosines.

Vectors of a label are dealt out to shards of bounded size. One task builds the graph of a shard
and searches it for the shard's own vectors and for those of every earlier shard of the label, so
any two vectors meet once. A beam that ends inside the wanted range is widened, and a sample of
the queries is checked against all vectors of the shard: while too few links were found, every
beam is widened. Equal vectors take part once, weighted by their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.neighbour_graph import BATCH, NeighbourGraph
from quarry.llm.tables import stored

#: Distinct vectors in a shard.
SHARD_VECTORS = 50_000
FIRST_BEAM = 32
AUDITED_QUERIES, AUDITED_RECALL = 200, 0.99
#: Single precision finds candidates this much below the limit; double precision decides.
MARGIN = 1e-4


class Shard:
    """A shard's graph and the links found in it."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, limit: float):
        self.ids, self.copies, self.limit = ids, copies, limit
        self.units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self.graph = NeighbourGraph(self.units)
        self.links = np.zeros(len(ids), np.int64)
        self.label = np.arange(len(ids))  # smallest position known to be connected
        self.beam = FIRST_BEAM
        self._search_members()

    def _linked(self, units: np.ndarray, own: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, member) with a cosine at or above the limit."""
        rows, beam = np.arange(len(units)), self.beam
        queries, members = [], []
        while len(rows):
            found, similar = self.graph.search(
                units[rows].astype(np.float32), beam, None if own is None else own[rows]
            )
            full = (similar[:, -1] >= self.limit - MARGIN) & (beam < len(self.ids))
            near = (similar >= self.limit - MARGIN) & ~full[:, None]
            at, place = np.nonzero(near)
            queries.append(rows[at])
            members.append(found[at, place])
            rows, beam = rows[full], 4 * beam
        query, member = np.concatenate(queries), np.concatenate(members)
        cosine = np.empty(len(query))
        for i in range(0, len(query), 100_000):
            part = slice(i, i + 100_000)
            cosine[part] = np.einsum("ij,ij->i", units[query[part]], self.units[member[part]])
        exact = cosine >= self.limit
        return query[exact], member[exact]

    def _search_members(self) -> None:
        n = len(self.ids)
        audited = np.random.default_rng(3).permutation(n)[:AUDITED_QUERIES]
        there = (self.units[audited] @ self.units.T >= self.limit).sum()
        while self.beam < n and len(self._linked(self.units[audited], None)[0]) < AUDITED_RECALL * there:
            self.beam *= 2
        for at in range(0, n, BATCH):
            own = np.arange(at, min(at + BATCH, n))
            query, member = self._linked(self.units[own], own)
            other = own[query] != member
            np.add.at(self.links, own[query[other]], self.copies[member[other]])
            self._join(own[query], member)

    def _join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Connect the members ``a[i]`` and ``b[i]``."""
        while True:
            low, high = np.minimum(self.label[a], self.label[b]), np.maximum(self.label[a], self.label[b])
            apart = low != high
            if not apart.any():
                return
            to = np.arange(len(self.ids))
            np.minimum.at(to, high[apart], low[apart])
            while (to[to] != to).any():
                to = to[to]
            self.label = to[self.label]

    def query(self, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        """Search for vectors of another shard and connect what each of them links."""
        units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        query, member = self._linked(units, None)
        np.add.at(self.links, member, copies[query])
        links = np.bincount(query, self.copies[member], len(ids)).astype(np.int64)
        first = np.full(len(ids), -1)
        first[query] = member
        self._join(first[query], member)
        linked = np.where(first >= 0, self.ids[first], ids)
        return _found(ids, links, linked)

    def members(self) -> pa.RecordBatch:
        return _found(self.ids, self.links, self.ids[self.label])


def _found(ids: np.ndarray, links: np.ndarray, linked: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(ids), pa.array(links), pa.array(linked)], ["rep", "links", "linked"])


def _searcher(limit: float):
    def columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)
        return batch["rep"].to_numpy(), batch["copies"].to_numpy(), vectors

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, shard = None, [], None
        for batch in batches:
            keys = np.stack([batch[c].to_numpy() for c in ("place", "visiting")])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                if start == end:
                    continue
                place, visiting = keys[:, start].tolist()
                if place != key:
                    if held:
                        shard = Shard(*map(np.concatenate, zip(*held)), limit)
                    if shard:
                        yield shard.members()
                    key, held, shard = place, [], None
                part = columns(batch.slice(start, end - start))
                if not visiting:
                    held.append(part)
                    continue
                if held:
                    shard, held = Shard(*map(np.concatenate, zip(*held)), limit), []
                for at in range(0, end - start if shard else 0, BATCH):
                    yield shard.query(*(c[at : at + BATCH] for c in part))
        if held:
            shard = Shard(*map(np.concatenate, zip(*held)), limit)
        if shard:
            yield shard.members()

    return search


def near_duplicate_vectors(
    vectors: DataFrame, limit: float = 0.98, shard_vectors: int = SHARD_VECTORS
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every vector (``vec_id, embedding, label``).

    Vectors with equal labels and lengths are linked if their cosine, in double precision, is at
    least ``limit``. ``component_id`` is the smallest id that links lead to, ``kept`` marks that
    vector. Null labels, null, empty and zero vectors and those with null or non-finite components
    are linked with nothing. Repeated rows are linked copies. Other columns are ignored.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = F.col("label").isNotNull() & F.coalesce(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        & F.exists(vector, lambda x: x != 0),
        F.lit(False),
    )
    rows = vectors.select("vec_id", "label", vector.alias("vector"), usable.alias("usable"))
    same = ["label", "vector"]
    classes = rows.filter("usable and vec_id is not null").groupBy(*same)
    classes = classes.agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
    classes = stored(classes.withColumn("size", F.size("vector")), "vector-classes")
    parts = F.ceil(F.count("*") / shard_vectors).cast("int")
    labels = classes.groupBy("label", "size").agg(parts.alias("shards"))
    own = F.pmod(F.xxhash64("rep"), F.col("shards")).cast("int")
    dealt = (
        classes.join(labels, ["label", "size"])
        .withColumn("own", own)
        .withColumn("shard", F.explode(F.sequence("own", F.col("shards") - 1)))
        .select(
            F.xxhash64("label", "size", "shard").alias("place"),
            (F.col("shard") != F.col("own")).cast("int").alias("visiting"),
            "rep",
            "copies",
            "vector",
        )
    )
    ordered = dealt.repartition("place").sortWithinPartitions("place", "visiting")
    found = stored(ordered.mapInArrow(_searcher(limit), "rep long, links long, linked long"), "vector-links")
    components = connected_components(found.select(F.col("linked").alias("a"), F.col("rep").alias("b")))
    counts = found.groupBy("rep").agg(F.sum("links").alias("links"))
    classes = (
        classes.join(counts, "rep")
        .join(components.withColumnRenamed("node", "rep"), "rep", "left")
        .select(*same, (F.col("links") + F.col("copies") - 1).alias("links"), F.coalesce("component", "rep").alias("component"))
        .withColumn("usable", F.lit(True))
    )
    component = F.coalesce("component", "vec_id")
    return rows.join(classes, [*same, "usable"], "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, component.isNull()).alias("kept"),
    )
