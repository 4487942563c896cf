"""Iterative link ranking over adjacency lines, with saved rounds and restart from a snapshot.

The loop runs on the driver. A round joins every page's rank with its links, sums what each page
receives and writes the new ranks as a table in the shared work folder, from which the next round
starts; so a lost executor costs at most one round. Pages are numbered once, so that rounds move
numbers instead of page names. Once most pages have settled, only those whose rank still moves send
anything along their links. A one-row summary observed during the write returns to the driver for
the stopping rule.

A saved round has one text line for every input line that has links, with the page's rank put in.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import graph as ops
from quarry.session import remove_folder, work_folder
from quarry.sources.graph_io import (
    parse_adjacency_lines,
    parse_rank_lines,
    read_adjacency,
    read_rank_state,
    write_rank_state,
)
from quarry.sources.tables import read_table
from quarry.sources.text_io import read_lines

log = logging.getLogger(__name__)

LINKS_TABLE = "link_lines"
SNAPSHOTS_TABLE = "rank_snapshots"
TOLERANCE = 0.001
MAX_ROUNDS = 100
# Links that one task of a round handles, from which the number of partitions follows.
LINKS_PER_PARTITION = 2_000_000
TOP_K = 100

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("round_no", T.IntegerType()),
        T.StructField("n_ranked", T.LongType()),
        T.StructField("n_converged", T.LongType()),
        T.StructField("rank_sum", T.DoubleType()),
        T.StructField("max_change", T.DoubleType()),
    ]
)


@dataclass
class Graph:
    """``adjacency(page, links)`` of all lines with links, ``nodes(page, out_degree)`` and N."""

    adjacency: DataFrame
    nodes: DataFrame
    n_pages: int


@dataclass
class RankingRun:
    """Outcome of a ranking run.

    ``state(page, out_degree, previous, rank, round_no)`` holds the last round's ranks and those
    before it; ``history`` has one row per round, ``snapshots`` the folders of the saved rounds.
    """

    state: DataFrame
    history: list[tuple] = field(default_factory=list)
    snapshots: list[str] = field(default_factory=list)

    @property
    def last_round(self) -> int:
        return self.history[-1][0] if self.history else 0

    @property
    def ranks(self) -> DataFrame:
        return self.state.select("page", "rank", "round_no")

    def history_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.history, HISTORY_SCHEMA)


def prepare_graph(adjacency: DataFrame, n_pages: int) -> Graph:
    """The graph of ``adjacency(page, links)`` rows; a page's links may be spread over many rows."""
    linked = adjacency.where(F.size("links") > 0).select("page", "links")
    return Graph(linked, ops.out_degrees(linked), n_pages)


def graph_from_lines(lines: DataFrame) -> Graph:
    return prepare_graph(parse_adjacency_lines(lines), count_pages(lines))


def count_pages(lines: DataFrame) -> int:
    """N: the distinct pages and link targets of adjacency lines."""
    return ops.page_count(lines).first().n_pages


@contextmanager
def _round_settings(spark: SparkSession, partitions: int):
    """Plan shuffles with ``partitions`` partitions and no broadcasts inside the block, then restore both.

    A broadcast passes through the driver, which would take in the ranks again in every round.
    """
    settings = {"spark.sql.shuffle.partitions": str(partitions), "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def _summary_columns(tol: float) -> list:
    move = F.abs(F.col("rank") - F.col("previous"))
    return [
        F.count(F.lit(1)).alias("n_ranked"),
        F.count_if(move < F.lit(tol)).alias("n_converged"),
        F.sum("rank").alias("rank_sum"),
        F.max(move).alias("max_change"),
    ]


def _written(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _named(state: DataFrame, names: DataFrame) -> DataFrame:
    """``state`` with the page names of ``names(number, name)`` in place of page numbers."""
    others = [c for c in state.columns if c != "page"]
    return state.join(names, F.col("page") == F.col("number")).select(F.col("name").alias("page"), *others)


def iterate_ranks(
    graph: Graph,
    state: DataFrame,
    start_round: int = 0,
    damping: float = ops.DAMPING,
    tol: float = TOLERANCE,
    min_converged: int | None = None,
    max_rounds: int = MAX_ROUNDS,
    snapshot_folder: str | None = None,
) -> RankingRun:
    """Run rounds from ``state(page, out_degree, rank)`` until enough pages settle.

    ``min_converged=None`` stops after the first round in which every ranked page moved by
    less than ``tol``; a number stops once at least that many did. At most ``max_rounds``
    rounds run, and a failing round raises. With ``snapshot_folder`` every round is also saved as
    ``page TAB rank TAB link...`` lines in ``part<round>``, and the counts of all rounds as a table
    in ``history/first_round=<round>``. A round is saved while the next one runs.

    Links, and lines if rounds are saved, are cached for the run where the ranks meet them, and
    released at its end. The numbered pages stay on disk,
    since lost cache blocks are rebuilt from them; later rounds are removed once superseded.
    """
    spark = state.sparkSession
    folder = work_folder(spark, "rank-rounds")
    numbered = state.select(F.monotonically_increasing_id().alias("number"), "page", "out_degree", "rank")
    pages = _written(numbered, f"{folder}/round{start_round}")
    n_links = pages.agg(F.sum("out_degree")).first()[0] or 0
    partitions = max(spark.sparkContext.defaultParallelism, -(-n_links // LINKS_PER_PARTITION))
    run = RankingRun(state=state)
    current = pages.select(F.col("number").alias("page"), "out_degree", F.lit(0.0).alias("move"), "rank")
    names = pages.select("number", F.col("page").alias("name"))
    superseded, saving, settled = None, None, False
    with _round_settings(spark, partitions), ThreadPoolExecutor(1) as saver:
        edges = ops.spread_edges(graph.adjacency, pages, "number").repartition(partitions, "src", "slot")
        edges = edges.sortWithinPartitions("src", "slot").persist(StorageLevel.MEMORY_AND_DISK)
        lines = ops.spread_lines(graph.adjacency, pages, "number").repartition(partitions, "src", "slot")
        if snapshot_folder is not None:
            lines = lines.sortWithinPartitions("src", "slot").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for round_no in range(start_round + 1, start_round + max_rounds + 1):
                observation = Observation(f"round{round_no}")
                if settled:
                    step = ops.rank_change_step(current, edges, damping)
                else:
                    step = ops.rank_step(current, edges, graph.n_pages, damping)
                step = step.observe(observation, *_summary_columns(tol))
                path = f"{folder}/round{round_no}"
                # Of pages at rest the move is zero, which takes less room than their previous rank.
                move = (F.col("rank") - F.col("previous")).alias("move")
                current = _written(step.select("page", "out_degree", move, "rank"), path)
                if saving:
                    run.snapshots.append(saving.result())
                if superseded:
                    remove_folder(spark, superseded)
                superseded = path
                s = observation.get
                n_ranked, n_converged = s["n_ranked"], s["n_converged"]
                # Earlier, ranks move by far more than their size, and adding up moves would round them.
                settled = settled or 2 * n_converged > n_ranked
                run.history.append((round_no, n_ranked, n_converged, s["rank_sum"], s["max_change"]))
                log.info("round %d: %d of %d ranked pages settled", round_no, n_converged, n_ranked)
                if snapshot_folder is not None:
                    saved = lines.join(ops.rank_shares(current), ["src", "slot"]).select("page", "rank", "links")
                    saving = saver.submit(write_rank_state, saved, snapshot_folder, round_no)
                if n_converged >= (n_ranked if min_converged is None else min_converged):
                    break
            if saving:
                run.snapshots.append(saving.result())
        finally:
            edges.unpersist()
            lines.unpersist()
    if snapshot_folder is not None:
        counts = f"{snapshot_folder.rstrip('/')}/history/first_round={start_round + 1}"
        run.history_frame(spark).coalesce(1).write.mode("overwrite").parquet(counts)
    last = current.select("page", "out_degree", (F.col("rank") - F.col("move")).alias("previous"), "rank")
    run.state = _named(last, names).withColumn("round_no", F.lit(run.last_round).cast("int"))
    return run


def initial_state(graph: Graph) -> DataFrame:
    """Every ranked page at rank 1.0."""
    return graph.nodes.select("page", "out_degree", F.lit(1.0).alias("rank"))


def rank_graph(
    graph: Graph,
    min_converged: int | None = None,
    max_rounds: int = MAX_ROUNDS,
    snapshot_folder: str | None = None,
) -> RankingRun:
    """Rank a graph from rank 1.0 everywhere."""
    return iterate_ranks(
        graph, initial_state(graph), min_converged=min_converged, max_rounds=max_rounds,
        snapshot_folder=snapshot_folder,
    )


def rank_lines(lines: DataFrame, **options) -> RankingRun:
    """Rank the pages of adjacency lines (``line`` column); options as in ``rank_graph``."""
    return rank_graph(graph_from_lines(lines), **options)


def rank_sources(graph: Graph) -> DataFrame:
    """``page, source, n_links, gain``: what each linking page gave to a page's final rank.

    A page's gains and the base ``(1 - d) / N`` add up to its rank. Links to pages without a rank
    give no rows, yet count among their source's links.
    """
    state = rank_graph(graph).state
    pairs = (
        graph.adjacency.select(F.col("page").alias("source"), F.explode("links").alias("page"))
        .groupBy("page", "source")
        .agg(F.count(F.lit(1)).alias("n_links"))
    )
    senders = state.select(F.col("page").alias("source"), (F.col("previous") / F.col("out_degree")).alias("share"))
    gain = F.lit(ops.DAMPING) * F.col("n_links") * F.col("share") / F.col("out_degree")
    return (
        pairs.join(state.select("page", "out_degree"), "page")
        .join(senders, "source")
        .select("page", "source", "n_links", gain.alias("gain"))
    )


# ---------------------------------------------------------------------------- restart


@dataclass
class Snapshot:
    """The latest saved round: its number, ranks, links and how many lines were unreadable."""

    round_no: int
    ranks: DataFrame
    adjacency: DataFrame
    n_unreadable: int


def latest_snapshot(snapshots: DataFrame) -> Snapshot:
    """Read the largest saved round: readable lines only, pages merged (largest rank, all links)."""
    last = snapshots.agg(F.max("round_no")).first()[0]
    if last is None:
        raise ValueError("no saved rounds")
    parsed = parse_rank_lines(snapshots.where(F.col("round_no") == F.lit(last)))
    kept = parsed.where(F.col("rank").isNotNull())
    n_unreadable = parsed.where(F.col("rank").isNull()).count()
    log.info("round %d restored, %d unreadable lines set aside", last, n_unreadable)
    return Snapshot(last, kept.groupBy("page").agg(F.max("rank").alias("rank")), kept.select("page", "links"), n_unreadable)


def resume(
    snapshots: DataFrame,
    n_pages: int,
    min_converged: int | None = None,
    max_rounds: int = MAX_ROUNDS,
    snapshot_folder: str | None = None,
) -> tuple[RankingRun, Snapshot]:
    """Continue a stopped run from its latest saved round; new rounds go to their own folders.

    ``n_pages`` is the N of the stopped run, which saved rounds do not hold.
    """
    snap = latest_snapshot(snapshots)
    graph = prepare_graph(snap.adjacency, n_pages)
    state = graph.nodes.join(snap.ranks, "page", "inner").select("page", "out_degree", "rank")
    run = iterate_ranks(
        graph, state, start_round=snap.round_no, min_converged=min_converged,
        max_rounds=max_rounds, snapshot_folder=snapshot_folder,
    )
    return run, snap


# ---------------------------------------------------------------------------- queries


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LINKS_TABLE).select("line")


def pagerank_job_from(spark: SparkSession, folder: str, snapshot_folder: str | None = None) -> DataFrame:
    """Rank until every ranked page settles, saving each round."""
    return rank_lines(_lines(spark, folder), snapshot_folder=snapshot_folder or work_folder(spark, "ranks")).ranks


def rank_link_files(spark: SparkSession, path: str, snapshot_folder: str) -> DataFrame:
    """Rank the pages of link files in a text folder as ``pagerank_job_from`` does, saving each round."""
    return rank_lines(read_lines(spark, path), snapshot_folder=snapshot_folder).ranks


def pagerank_literal_stop_from(spark: SparkSession, folder: str, snapshot_folder: str | None = None) -> DataFrame:
    """Rank until at least four pages settle in one round."""
    saved = snapshot_folder or work_folder(spark, "ranks")
    return rank_lines(_lines(spark, folder), min_converged=4, snapshot_folder=saved).ranks


def pagerank_resume_from(
    spark: SparkSession, folder: str, snapshot_folder: str | None = None, n_pages: int | None = None
) -> DataFrame:
    """Continue from the latest saved round; ``n_pages`` defaults to the pages of the link files."""
    run, _ = resume(
        read_table(spark, folder, SNAPSHOTS_TABLE),
        n_pages if n_pages is not None else count_pages(_lines(spark, folder)),
        snapshot_folder=snapshot_folder or work_folder(spark, "ranks"),
    )
    return run.ranks


def rank_history_from(spark: SparkSession, folder: str) -> DataFrame:
    return rank_lines(_lines(spark, folder)).history_frame(spark)


def rank_sources_from(spark: SparkSession, folder: str) -> DataFrame:
    return rank_sources(graph_from_lines(_lines(spark, folder)))


def top_ranked_pages_from(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` highest final ranks; ties by page in byte order.

    ``orderBy().limit(k)`` runs as a distributed top-k (each task keeps k rows), so numbering
    the k survivors in one window is cheap.
    """
    top = rank_lines(_lines(spark, folder)).state.orderBy(F.col("rank").desc(), F.col("page").asc()).limit(k)
    order = F.row_number().over(Window.orderBy(F.col("rank").desc(), F.col("page").asc()))
    return top.select(order.cast("int").alias("pos"), "page", "rank")


def rank_step_from(spark: SparkSession, folder: str) -> DataFrame:
    """Round one from rank 1.0 everywhere, with each page's received mass."""
    graph = graph_from_lines(_lines(spark, folder))
    step = ops.rank_step(initial_state(graph), ops.spread_edges(graph.adjacency, graph.nodes), graph.n_pages)
    return step.select("page", "out_degree", "mass", "rank")


def rank_mass_audit(snapshots: DataFrame) -> DataFrame:
    """Per saved round: ranked pages, links, rank total and the rank lost to pages with no rank.

    A round's lines are merged per page as a restart merges them (largest rank, all links). A
    page with links sends ``rank / out_degree`` along each link; what reaches a page that has no
    links in that round is lost, which is why ranks do not sum to a fixed total. Returns
    ``round_no, n_ranked, n_links, n_unreadable, rank_sum, lost_mass, lost_share`` for every
    round present, ``lost_share`` null when nothing was sent.

    Sums run in 18-decimal fixed point, which is exact in any order, so the figures do not
    depend on partitioning or cluster size. Shares are summed per target before the lost ones
    are picked out, so a target linked from everywhere costs one partial sum per task; a page
    with a huge link list is a skewed join key that adaptive execution splits.
    """
    exact = "decimal(38,18)"
    parsed = parse_rank_lines(snapshots)
    kept = parsed.where(F.col("rank").isNotNull())
    senders = (
        kept.groupBy("round_no", "page")
        .agg(F.max("rank").alias("rank"), F.sum(F.size("links")).cast("bigint").alias("out_degree"))
        .where(F.col("out_degree") > 0)
    )
    shares = senders.select("round_no", F.col("page").alias("src"), (F.col("rank") / F.col("out_degree")).alias("share"))
    links = kept.select("round_no", F.col("page").alias("src"), F.explode("links").alias("dst"))
    received = links.join(shares, ["round_no", "src"], "inner").groupBy("round_no", "dst").agg(
        F.sum(F.col("share").cast(exact)).alias("mass")
    )
    lost = (
        received.join(senders.select("round_no", F.col("page").alias("dst")), ["round_no", "dst"], "left_anti")
        .groupBy("round_no")
        .agg(F.sum("mass").alias("lost_mass"))
    )
    totals = senders.groupBy("round_no").agg(
        F.count(F.lit(1)).alias("n_ranked"),
        F.sum("out_degree").alias("n_links"),
        F.sum(F.col("rank").cast(exact)).alias("rank_sum"),
    )
    unreadable = parsed.where(F.col("rank").isNull()).groupBy("round_no").agg(F.count(F.lit(1)).alias("n_unreadable"))
    rounds = snapshots.select("round_no").distinct()
    out = rounds.join(totals, "round_no", "left").join(unreadable, "round_no", "left").join(lost, "round_no", "left")
    rank_sum = F.coalesce(F.col("rank_sum").cast("double"), F.lit(0.0))
    lost_mass = F.coalesce(F.col("lost_mass").cast("double"), F.lit(0.0))
    return out.select(
        F.col("round_no").cast("int").alias("round_no"),
        F.coalesce(F.col("n_ranked"), F.lit(0)).cast("bigint").alias("n_ranked"),
        F.coalesce(F.col("n_links"), F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce(F.col("n_unreadable"), F.lit(0)).cast("bigint").alias("n_unreadable"),
        rank_sum.alias("rank_sum"),
        lost_mass.alias("lost_mass"),
        F.when(rank_sum > 0, lost_mass / rank_sum).alias("lost_share"),
    )


def rank_mass_audit_from(spark: SparkSession, folder: str) -> DataFrame:
    return rank_mass_audit(read_table(spark, folder, SNAPSHOTS_TABLE))


def read_adjacency_from(spark: SparkSession, folder: str) -> DataFrame:
    return read_adjacency(_lines(spark, folder))


def read_rank_state_from(spark: SparkSession, folder: str, rejected_folder: str | None = None) -> DataFrame:
    """Readable lines of all saved rounds; the counts of the others are stored in ``rejected_folder``."""
    state, rejected = read_rank_state(read_table(spark, folder, SNAPSHOTS_TABLE))
    rejected.write.mode("overwrite").parquet(rejected_folder or work_folder(spark, "unreadable-ranks"))
    return state


def page_set_from(spark: SparkSession, folder: str) -> DataFrame:
    return ops.page_set(_lines(spark, folder))


def page_count_from(spark: SparkSession, folder: str) -> DataFrame:
    return ops.page_count(_lines(spark, folder))


def vanishing_pages_from(spark: SparkSession, folder: str) -> DataFrame:
    return ops.vanishing_pages(_lines(spark, folder))


def approx_page_count_from(spark: SparkSession, folder: str) -> DataFrame:
    return ops.approx_page_count(_lines(spark, folder))
