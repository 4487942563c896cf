"""Which pages of a link graph reach each other, and how the rest hangs on the largest such group.

Pages that can reach each other by links form a group. Pages are numbered first, so that rounds move
numbers instead of page names. The loops run on the driver; every round is a
few joins and aggregations of narrow rows whose result is written to the shared work folder, so a
lost executor costs one round and no page or link passes through the driver. The number of rounds
follows the longest way through the graph, not its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry.operators.graph import page_set
from quarry.session import work_folder
from quarry.sources.graph_io import parse_adjacency_lines
from quarry.sources.tables import read_table


class _Store:
    """Numbered tables in one work folder."""

    def __init__(self, spark: SparkSession):
        self.spark, self.folder, self.tables = spark, work_folder(spark, "link-regions"), 0

    def __call__(self, frame: DataFrame) -> DataFrame:
        return self.counted(frame, F.lit(True))[0]

    def counted(self, frame: DataFrame, condition: Column) -> tuple[DataFrame, int]:
        """The stored table and how many of its rows meet ``condition``, counted while writing."""
        self.tables += 1
        path, counts = f"{self.folder}/{self.tables}", Observation()
        frame.observe(counts, F.count_if(condition).alias("n")).write.parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path), counts.get["n"]


def _spread(edges: DataFrame, marks: DataFrame, store: _Store) -> DataFrame:
    """``node, mark``: the smallest mark that reaches each node along ``edges(src, dst)``.

    ``marks(node, mark)`` are the marks to begin with; only nodes whose mark fell pass it on.
    """
    marks, n_fell = store.counted(marks.withColumn("fell", F.lit(True)), F.lit(True))
    while n_fell:
        sent = edges.join(marks.where("fell").select(F.col("node").alias("src"), "mark"), "src")
        sent = sent.groupBy(F.col("dst").alias("node")).agg(F.min("mark").alias("sent"))
        lower = F.coalesce(F.col("sent") < F.col("mark"), F.col("sent").isNotNull())
        marks = marks.join(sent, "node", "full").select(
            "node", F.least("mark", "sent").alias("mark"), lower.alias("fell")
        )
        marks, n_fell = store.counted(marks, F.col("fell"))
    return marks.select("node", "mark")


def _between_linked(edges: DataFrame, store: _Store) -> tuple[DataFrame, int]:
    """Edges between nodes that have links both in and out, applied until all have, and their number.

    A node without either is on no way back to itself.
    """
    edges, left = store.counted(edges, F.lit(True))
    before = None
    while left and left != before:
        before = left
        both = edges.select(F.col("src").alias("node")).intersect(edges.select(F.col("dst").alias("node")))
        kept = edges.join(both.withColumnRenamed("node", "src"), "src", "left_semi")
        kept = kept.join(both.withColumnRenamed("node", "dst"), "dst", "left_semi").select("src", "dst")
        edges, left = store.counted(kept, F.lit(True))
    return edges, left


def mutual_groups(edges: DataFrame, store: _Store) -> DataFrame:
    """``node, root`` of every node that some other node shares a way there and back with.

    Each round spreads marks along the links, the node with most links first. The nodes that a mark
    reaches, and that reach its owner without leaving them, are one group. Groups found are taken
    out; links between nodes of different marks join no group and go too.
    """
    found = None
    edges, n_edges = _between_linked(edges, store)
    while n_edges:
        ends = edges.select(F.col("src").alias("node")).unionAll(edges.select(F.col("dst").alias("node")))
        owners = ends.groupBy("node").agg((-F.count("*")).alias("n")).select("node", F.struct("n", "node").alias("mark"))
        marks = _spread(edges, owners, store)
        ahead, behind = marks.toDF("src", "src_mark"), marks.toDF("dst", "dst_mark")
        alike = edges.join(ahead, "src").join(behind, "dst").where("src_mark = dst_mark").select("src", "dst")
        alike = store(alike)
        roots = marks.where("node = mark.node")
        back = _spread(alike.select(F.col("dst").alias("src"), F.col("src").alias("dst")), roots, store)
        group = back.select("node", F.col("mark.node").alias("root"))
        found = group if found is None else found.unionByName(group)
        gone = back.select("node")
        left = alike.join(gone.withColumnRenamed("node", "src"), "src", "left_anti")
        left = left.join(gone.withColumnRenamed("node", "dst"), "dst", "left_anti").select("src", "dst")
        edges, n_edges = _between_linked(left, store)
    return found if found is not None else edges.select(F.col("src").alias("node"), F.col("dst").alias("root"))


def _numbered_edges(lines: DataFrame, numbers: DataFrame) -> DataFrame:
    """``src, dst``: the distinct links between different pages, by the numbers of ``numbers(page, node)``."""
    links = parse_adjacency_lines(lines).select("page", F.explode("links").alias("target")).where("page <> target")
    from_pages = links.join(numbers.withColumnRenamed("node", "src"), "page").select("src", "target")
    return from_pages.join(numbers.toDF("target", "dst"), "target").select("src", "dst").distinct()


def link_regions(lines: DataFrame) -> DataFrame:
    """``page, group_page, n_pages, region`` of every page and link target of adjacency lines.

    ``group_page`` is the smallest page of the group in byte order. The core is the largest group,
    among equals the one with the smallest page; ``in`` pages reach it, ``out`` pages are reached
    from it, and ``other`` pages are neither. Repeated links and links to oneself change nothing.
    """
    store = _Store(lines.sparkSession)
    numbers = store(page_set(lines).where("page is not null").select("page", F.monotonically_increasing_id().alias("node")))
    edges = store(_numbered_edges(lines, numbers))
    groups = mutual_groups(edges, store)
    named = numbers.join(groups, "node", "left")
    named = store(named.select("node", "page", F.coalesce("root", "node").alias("root")))
    sizes = named.groupBy("root").agg(F.min("page").alias("group_page"), F.count("*").alias("n_pages"))
    sizes = store(sizes)
    core = sizes.orderBy(F.col("n_pages").desc(), "group_page").limit(1)
    pages = store(named.join(sizes, "root"))
    start = pages.join(core.select("root"), "root", "left_semi").select("node", F.lit(0).alias("mark"))
    reached = _spread(edges, start, store).select("node", F.lit(True).alias("out"))
    reaching = _spread(edges.toDF("dst", "src").select("src", "dst"), start, store).select("node", F.lit(True).alias("in"))
    region = (
        F.when(F.col("out") & F.col("in"), "core").when(F.col("in"), "in").when(F.col("out"), "out").otherwise("other")
    )
    return pages.join(reached, "node", "left").join(reaching, "node", "left").select(
        "page", "group_page", "n_pages", region.alias("region")
    )


def link_regions_from(spark: SparkSession, folder: str) -> DataFrame:
    """The regions of the link files of a table folder."""
    return link_regions(read_table(spark, folder, "link_lines"))
