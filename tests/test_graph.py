"""Link ranking on two hand-worked graphs, its stopping rules, snapshots and restart."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quarry.operators import graph as ops
from quarry.plans import link_regions as regions
from quarry.plans import ranking
from quarry.plans.link_regions import link_regions
from quarry.sources.graph_io import read_adjacency, read_rank_state

FOUR_PAGES = "A\tB\tC\nB\tC\nC\tA\tD\nD\tA\tB\tC\n"
FOUR_PAGES_ROUND_1 = {"A": 0.391667, "B": 0.745833, "C": 0.816667, "D": 0.179167}
# a repeated link, a self-link, an empty field, no in-links (C), no out-links (D), target only (X)
EDGE_CASES = "A\tB\tB\tX\nB\tA\t\tB\nC\tA\nD\n"
EDGE_CASES_ROUND_1 = {"A": 0.455, "B": 0.525833, "C": 0.03}


def lines(spark, text: str):
    return spark.createDataFrame([(line,) for line in text.split("\n")[:-1]], "line string")


def ranks(df) -> dict[str, float]:
    return {r.page: round(r.rank, 6) for r in df.collect()}


@pytest.mark.parametrize(
    "text,n_pages,round_1",
    [(FOUR_PAGES, 4, FOUR_PAGES_ROUND_1), (EDGE_CASES, 5, EDGE_CASES_ROUND_1)],
    ids=["four_pages", "edge_cases"],
)
def test_first_round(spark, text, n_pages, round_1):
    graph = ranking.graph_from_lines(lines(spark, text))
    assert graph.n_pages == n_pages
    edges = ops.spread_edges(graph.adjacency, graph.nodes)
    step = ops.rank_step(ranking.initial_state(graph), edges, graph.n_pages)
    assert ranks(step) == round_1


def test_page_set_and_counts(spark):
    df = lines(spark, EDGE_CASES)
    pages = {r.page: (r.listed, r.ranked) for r in ops.page_set(df).collect()}
    assert pages == {
        "A": (True, True), "B": (True, True), "C": (True, True), "D": (True, False), "X": (False, False),
    }
    count = ops.page_count(df).first()
    assert (count.n_pages, count.n_listed, count.n_ranked, count.n_links) == (5, 4, 3, 6)
    vanishing = {(r.page, r.reason, r.in_links) for r in ops.vanishing_pages(df).collect()}
    assert vanishing == {("D", "no_links", 0), ("X", "target_only", 1)}


def test_adjacency_merges_lines_of_a_page(spark):
    df = lines(spark, "A\tB\nA\tC\tB\n\nA\tB\n")
    adj = {r.page: (sorted(r.links), r.n_lines) for r in read_adjacency(df).collect()}
    assert adj == {"A": (["B", "B", "B", "C"], 3), "": ([], 1)}


def test_all_pages_rule_runs_until_every_page_settles(spark):
    run = ranking.rank_lines(lines(spark, FOUR_PAGES))
    history = run.history
    assert history[-1][1] == history[-1][2] == 4
    assert all(n_conv < n_ranked for _r, n_ranked, n_conv, *_ in history[:-1])
    assert {r.round_no for r in run.state.collect()} == {run.last_round}


def test_literal_rule_never_met_stops_at_the_round_limit(spark):
    run = ranking.rank_lines(lines(spark, EDGE_CASES), min_converged=4, max_rounds=5)
    assert run.last_round == 5 and len(run.history) == 5


def test_restart_from_a_snapshot_equals_an_unbroken_run(spark, scratch):
    df = lines(spark, FOUR_PAGES)
    unbroken = ranking.rank_lines(df)
    stopped = ranking.rank_lines(df, max_rounds=2, snapshot_folder=f"{scratch}/ranks")
    assert len(stopped.snapshots) == 2
    saved = spark.read.text(stopped.snapshots[-1]).select(
        F.lit(2).alias("round_no"), F.lit("part-0").alias("shard"), F.col("value").alias("line")
    )
    resumed, snap = ranking.resume(saved, n_pages=4)
    assert snap.round_no == 2 and snap.n_unreadable == 0
    assert resumed.last_round == unbroken.last_round
    assert ranks(resumed.state) == ranks(unbroken.state)


def test_snapshot_lines_with_unreadable_ranks_are_set_aside(spark):
    # made-up saved round with a comma decimal, text, a missing rank, an exponent form and a rank ending in CR
    rows = [(3, "s", "A\t0.25\tB"), (3, "s", "B\t0,125\tA"), (3, "s", "C\tn/a"), (3, "s", "D"), (3, "s", "E\t1.5E-3\tA\t\tB"), (3, "s", "F\t0.5\r\tA")]
    snapshots = spark.createDataFrame(rows, "round_no int, shard string, line string")
    state, rejected = read_rank_state(snapshots)
    assert {(r.page, r.rank, tuple(r.links)) for r in state.collect()} == {("A", 0.25, ("B",)), ("E", 0.0015, ("A", "B"))}
    assert [tuple(r) for r in rejected.collect()] == [(3, 4)]


def test_approximate_page_count_is_close(spark):
    df = lines(spark, EDGE_CASES)
    assert abs(ops.approx_page_count(df).first()[0] - 5) <= 0.1


# a hub page H linking to every other page, some targets twice, plus a small ring
HUB = "H\tA\tB\tC\tD\tE\tF\tA\tB\nA\tB\nB\tC\nC\tA\tH\nD\tH\nE\tH\nF\tH\tA\n"


def saved_round(spark, path: str):
    return sorted((f[0], round(float(f[1]), 9), tuple(f[2:])) for f in (r.value.split("\t") for r in spark.read.text(path).collect()))


def test_saved_round_has_one_line_per_line_with_links(spark, scratch):
    run = ranking.rank_lines(lines(spark, "A\tB\t\tC\nA\tB\nB\tA\nC\n"), max_rounds=1, snapshot_folder=scratch)
    rank = {r.page: round(r.rank, 9) for r in run.state.collect()}
    assert saved_round(spark, run.snapshots[0]) == [
        ("A", rank["A"], ("B",)), ("A", rank["A"], ("B", "C")), ("B", rank["B"], ("A",)),
    ]


@pytest.mark.parametrize("text", [FOUR_PAGES, EDGE_CASES, HUB], ids=["four_pages", "edge_cases", "hub"])
def test_ranks_do_not_depend_on_how_links_are_dealt(spark, scratch, monkeypatch, text):
    df = lines(spark, text)
    whole = ranking.rank_lines(df, snapshot_folder=f"{scratch}/whole")
    monkeypatch.setattr(ops, "LINKS_PER_SLOT", 2)
    graph = ranking.graph_from_lines(df)
    edges = ops.spread_edges(graph.adjacency, graph.nodes)
    assert edges.select("src", "slot").distinct().count() > edges.select("src").distinct().count()
    dealt = ranking.rank_lines(df, snapshot_folder=f"{scratch}/dealt")
    assert ranks(dealt.state) == ranks(whole.state)
    assert [h[:3] for h in dealt.history] == [h[:3] for h in whole.history]
    assert saved_round(spark, dealt.snapshots[-1]) == saved_round(spark, whole.snapshots[-1])


def test_run_saves_its_counts_and_releases_its_cache(spark, scratch):
    cached = spark.sparkContext._jsc.getPersistentRDDs().size()
    run = ranking.rank_lines(lines(spark, FOUR_PAGES), snapshot_folder=scratch)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == cached
    counts = spark.read.parquet(f"{scratch}/history").orderBy("round_no").collect()
    assert [(r.round_no, r.n_ranked, r.n_converged) for r in counts] == [h[:3] for h in run.history]


def test_saved_rounds_are_compressed(spark, scratch):
    # made-up pages with long names, so that a saved round is mostly names
    text = "".join(f"{'p' * 500}{i}\t{'p' * 500}{(i + 1) % 50}\n" for i in range(50))
    run = ranking.rank_lines(lines(spark, text), max_rounds=1, snapshot_folder=scratch)
    assert sum(f.stat().st_size for f in Path(run.snapshots[0]).glob("part-*")) < len(text) / 4


def rounds_written(monkeypatch) -> list:
    """The tables that rounds write from now on, the starting one first."""
    written, write = [], ranking._written

    def noting(frame, path):
        written.append((frame, frame._jdf.queryExecution().executedPlan().toString()))
        return write(frame, path)

    monkeypatch.setattr(ranking, "_written", noting)
    return written


def test_rounds_move_numbers_instead_of_page_names(spark, monkeypatch):
    written = rounds_written(monkeypatch)
    ranking.rank_lines(lines(spark, HUB), max_rounds=2)
    assert [dict(frame.dtypes)["page"] for frame, _plan in written] == ["string", "bigint", "bigint"]


def test_rounds_broadcast_nothing(spark, monkeypatch):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    written = rounds_written(monkeypatch)
    ranking.rank_lines(lines(spark, HUB), max_rounds=3)
    assert not any("Broadcast" in plan for _frame, plan in written[1:])
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == before


def test_rounds_find_links_in_order(spark, monkeypatch):
    written = rounds_written(monkeypatch)
    ranking.rank_lines(lines(spark, HUB), max_rounds=2)
    # of all that the plan names before the links, only the ranks and what they received are sorted
    assert written[-1][1].split("InMemoryRelation")[0].count("Sort [") == 2


def test_pages_that_stopped_moving_send_nothing(spark, monkeypatch):
    senders, receive = [], ops.incoming_mass

    def noting(edges, shares):
        senders.append(shares.count())
        return receive(edges, shares)

    monkeypatch.setattr(ops, "incoming_mass", noting)
    # A and B keep passing rank to each other; nothing links to the others, so they stop after one round
    links = {"A": "B", "B": "A"} | {f"p{i}": "A" for i in range(8)}
    run = ranking.rank_lines(lines(spark, "".join(f"{page}\t{link}\n" for page, link in links.items())), max_rounds=6)
    assert senders[0] == 10 and senders[-1] == 2
    expected = dict.fromkeys(links, 1.0)
    for _ in run.history:
        sent = {page: sum(expected[p] for p, link in links.items() if link == page) for page in links}
        expected = {page: 0.15 / 10 + 0.85 * mass for page, mass in sent.items()}
    assert {r.page: r.rank for r in run.state.collect()} == pytest.approx(expected, rel=1e-12)


def test_gains_and_base_add_up_to_the_rank(spark):
    graph = ranking.graph_from_lines(lines(spark, HUB))
    final = {r.page: r.rank for r in ranking.rank_graph(graph).state.collect()}
    gained = ranking.rank_sources(graph).groupBy("page").agg(F.sum("gain").alias("gain")).collect()
    gains = {r.page: r.gain for r in gained}
    assert {p: pytest.approx(0.15 / graph.n_pages + gains.get(p, 0.0)) for p in final} == final


def test_rank_mass_audit_on_a_hand_worked_round(spark):
    # made-up saved rounds: page A appears on two lines, X is a link-only target, one line unreadable
    rows = [
        (1, "s", "A\t0.4\tB\tX"),
        (1, "s", "A\t0.2\tB"),
        (1, "s", "B\t0.3\tA"),
        (1, "s", "C\tbad\tA"),
        (1, "s", "D\t0.5"),
        (2, "s", "E\tn/a"),
    ]
    snapshots = spark.createDataFrame(rows, "round_no int, shard string, line string")
    got = {r.round_no: r for r in ranking.rank_mass_audit(snapshots).collect()}
    one = got[1]
    # A: rank 0.4 over 3 links (B, X, B); B: rank 0.3 over 1 link; X gets 0.4 / 3
    assert (one.n_ranked, one.n_links, one.n_unreadable) == (2, 4, 1)
    assert one.rank_sum == pytest.approx(0.7)
    assert one.lost_mass == pytest.approx(0.4 / 3)
    assert one.lost_share == pytest.approx((0.4 / 3) / 0.7)
    two = got[2]
    assert (two.n_ranked, two.n_links, two.n_unreadable, two.rank_sum, two.lost_mass, two.lost_share) == (0, 0, 1, 0.0, 0.0, None)


def test_regions_of_random_graphs_match_plain_reachability(spark):
    random.seed(11)
    for n_links in (16, 40):
        links = {(random.randrange(24), random.randrange(24)) for _ in range(n_links)}
        # A long chain that leads back to its start, and one that does not.
        links |= {(i, i + 1) for i in range(30, 39)} | {(39, 30)} | {(i, i + 1) for i in range(50, 58)}
        pages = {p for link in links for p in link}
        reach = {p: {p} for p in pages}
        for _ in pages:
            for a, b in links:
                reach[a] |= reach[b]
        groups = {p: sorted(f"p{q}" for q in reach[p] if p in reach[q]) for p in pages}
        core = min(groups.values(), key=lambda g: (-len(g), g[0]))
        want = set()
        for p in pages:
            into, out = any(f"p{q}" in core for q in reach[p]), any(p in reach[q] for q in pages if f"p{q}" in core)
            region = {(True, True): "core", (True, False): "in", (False, True): "out"}.get((into, out), "other")
            want.add((f"p{p}", groups[p][0], len(groups[p]), region))
        lines = spark.createDataFrame([(f"p{a}\tp{b}\tp{b}",) for a, b in links], "line string")
        assert {tuple(r) for r in link_regions(lines).collect()} == want


def test_ranking_reads_link_files_from_a_folder(spark, scratch):
    spark.createDataFrame([(line,) for line in FOUR_PAGES.split("\n")[:-1]], "line string").repartition(2).write.text(f"{scratch}/links")
    ranks = ranking.rank_link_files(spark, f"{scratch}/links", f"{scratch}/ranks")
    expected = ranking.rank_lines(lines(spark, FOUR_PAGES)).ranks
    assert {r.page: pytest.approx(r.rank) for r in ranks.collect()} == {r.page: r.rank for r in expected.collect()}


def test_rounds_of_link_regions_move_numbers_instead_of_page_names(spark, monkeypatch):
    seen = []

    def noting(edges, marks, store):
        seen.extend([dict(edges.dtypes)["src"], dict(marks.dtypes)["node"]])
        return spread(edges, marks, store)

    spread = regions._spread
    monkeypatch.setattr(regions, "_spread", noting)
    got = {r.page: (r.group_page, r.n_pages, r.region) for r in link_regions(lines(spark, "B\tC\nC\tB\tD\nA\tB\n")).collect()}
    assert got == {"A": ("A", 1, "in"), "B": ("B", 2, "core"), "C": ("B", 2, "core"), "D": ("D", 1, "out")}
    assert set(seen) == {"bigint"}
