"""Link-graph operators: edges, the page set, counts and one damped ranking round.

The ranking formula, with N the number of distinct pages and link targets:

    rank_0(v)   = 1.0
    mass_k(v)   = sum over links u -> v of rank_k(u) / outdeg(u)
    rank_k+1(v) = (1 - d) / N + d * mass_k(v) / outdeg(v)        only where outdeg(v) > 0

The received mass is divided by the receiving page's own out-degree, so ranks do not sum to
one. Pages without links and link-only targets get no rank; links to them still count in the
sender's out-degree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.sources.graph_io import parse_adjacency_lines

DAMPING = 0.85
# Links of one page that share a join key; a page with more has proportionally more keys.
LINKS_PER_SLOT = 100_000


def page_stats(lines: DataFrame) -> DataFrame:
    """``page, listed, ranked, in_links`` for every distinct page or link string.

    One aggregation over line and link rows: ``listed`` if some line names it as its page,
    ``ranked`` if its lines hold at least one link, ``in_links`` the link fields equal to it.
    Partial aggregation keeps hub pages (targets of links from everywhere) cheap.
    """
    parsed = parse_adjacency_lines(lines)
    as_page = parsed.select(
        "page",
        F.lit(True).alias("listed"),
        (F.size("links") > 0).alias("has_links"),
        F.lit(0).alias("incoming"),
    )
    as_target = parsed.select(
        F.explode("links").alias("page"),
        F.lit(False).alias("listed"),
        F.lit(False).alias("has_links"),
        F.lit(1).alias("incoming"),
    )
    return as_page.unionByName(as_target).groupBy("page").agg(
        F.bool_or("listed").alias("listed"),
        F.bool_or("has_links").alias("ranked"),
        F.sum("incoming").cast("bigint").alias("in_links"),
    )


def page_set(lines: DataFrame) -> DataFrame:
    """``page, listed, ranked``: every page counted in N."""
    return page_stats(lines).select("page", "listed", "ranked")


def page_count(lines: DataFrame) -> DataFrame:
    """One row: ``n_pages`` (N), ``n_listed``, ``n_ranked``, ``n_links`` - all exact."""
    stats = page_stats(lines)
    return stats.agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count_if("listed").alias("n_listed"),
        F.count_if("ranked").alias("n_ranked"),
        F.coalesce(F.sum("in_links"), F.lit(0)).cast("bigint").alias("n_links"),
    )


def vanishing_pages(lines: DataFrame) -> DataFrame:
    """``page, reason, in_links``: pages counted in N that never get a rank."""
    return page_stats(lines).where(~F.col("ranked")).select(
        "page",
        F.when(F.col("listed"), F.lit("no_links")).otherwise(F.lit("target_only")).alias("reason"),
        "in_links",
    )


def out_degrees(adjacency: DataFrame) -> DataFrame:
    """``page, out_degree`` of every page with at least one link: the ranked pages.

    ``adjacency`` holds ``page, links``; a page may have several rows.
    """
    degrees = adjacency.groupBy("page").agg(F.sum(F.size("links")).cast("bigint").alias("out_degree"))
    return degrees.where(F.col("out_degree") > 0)


def approx_page_count(lines: DataFrame, rsd: float = 0.005) -> DataFrame:
    """One row ``n_pages_est``: HyperLogLog++ estimate of N (standard error ``rsd``).

    For sizing only; the ranking formula always uses the exact count.
    """
    parsed = parse_adjacency_lines(lines)
    names = parsed.select("page").unionByName(parsed.select(F.explode("links").alias("page")))
    return names.agg(F.approx_count_distinct("page", rsd).cast("double").alias("n_pages_est"))


def _slots(out_degree: Column) -> Column:
    """Over how many slots a page's links are dealt: one for every ``LINKS_PER_SLOT`` begun."""
    return F.ceil(out_degree / F.lit(LINKS_PER_SLOT))


def spread_edges(adjacency: DataFrame, nodes: DataFrame, name: str = "page") -> DataFrame:
    """``src, slot, dst``: the links that lead to ranked pages, dealt over slots of their source.

    ``nodes`` holds ``page, out_degree`` of the ranked pages, one row each; ``name`` is its column that
    stands for a page in the result, such as a number. ``(src, slot)`` is the key on which
    ranks meet links, so no key holds much more than ``LINKS_PER_SLOT`` links. Links to pages
    without a rank are left out: what they carry is lost anyway.
    """
    sources = nodes.select("page", F.col(name).alias("src"), _slots(F.col("out_degree")).alias("n_slots"))
    links = adjacency.join(sources, "page").select("src", "n_slots", F.posexplode("links").alias("place", "target"))
    slot = F.pmod(F.xxhash64("target", "place"), F.col("n_slots"))
    ranked = nodes.select(F.col("page").alias("target"), F.col(name).alias("dst"))
    return links.select("src", slot.alias("slot"), "target").join(ranked, "target").select("src", "slot", "dst")


def spread_lines(adjacency: DataFrame, nodes: DataFrame, name: str = "page") -> DataFrame:
    """``src, slot, page, links``: every line of the ranked pages, dealt over the slots of its page.

    ``nodes`` and ``name`` are those of ``spread_edges``.
    """
    sources = nodes.select("page", F.col(name).alias("src"), _slots(F.col("out_degree")).alias("n_slots"))
    numbered = adjacency.select("page", "links", F.monotonically_increasing_id().alias("place"))
    return numbered.join(sources, "page").select("src", F.pmod("place", "n_slots").alias("slot"), "page", "links")


def rank_shares(state: DataFrame) -> DataFrame:
    """``src, slot, share, rank``: each page's rank, also split evenly over its links, once per slot of them."""
    return state.select(
        F.col("page").alias("src"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), _slots(F.col("out_degree")) - 1)).alias("slot"),
        (F.col("rank") / F.col("out_degree")).alias("share"),
        "rank",
    )


def incoming_mass(edges: DataFrame, shares: DataFrame) -> DataFrame:
    """``page, mass``: rank received by each page, summed map-side before the shuffle."""
    sent = edges.join(shares, ["src", "slot"], "inner")
    return sent.groupBy(F.col("dst").alias("page")).agg(F.sum("share").alias("mass"))


def rank_step(state: DataFrame, edges: DataFrame, n_pages: int, damping: float = DAMPING) -> DataFrame:
    """One round: ``page, out_degree, mass, rank, previous`` for every ranked page.

    ``state`` holds ``page, out_degree, rank``; ``edges`` comes from ``spread_edges``.
    """
    mass = incoming_mass(edges, rank_shares(state))
    # 1 - d written as its decimal value (0.15, not 0.15000000000000002) before dividing by N
    base = round(1.0 - damping, 12) / max(n_pages, 1)
    return state.join(mass, "page", "left").select(
        "page",
        "out_degree",
        F.coalesce(F.col("mass"), F.lit(0.0)).alias("mass"),
        (F.lit(base) + F.lit(damping) * F.coalesce(F.col("mass"), F.lit(0.0)) / F.col("out_degree")).alias("rank"),
        F.col("rank").alias("previous"),
    )


def rank_change_step(state: DataFrame, edges: DataFrame, damping: float = DAMPING) -> DataFrame:
    """The round of ``rank_step``, in which only pages whose rank moved in the last round send anything.

    ``state`` also holds ``move``, by how much. Received mass is a sum over links, so a page's rank
    moves by what its linking pages' moves add to it; here ``mass`` is that addition.
    """
    moves = state.where(F.col("move") != 0).select("page", "out_degree", F.col("move").alias("rank"))
    mass = incoming_mass(edges, rank_shares(moves))
    added = F.coalesce(F.col("mass"), F.lit(0.0))
    return state.select("page", "out_degree", "rank").join(mass, "page", "left").select(
        "page",
        "out_degree",
        added.alias("mass"),
        (F.col("rank") + F.lit(damping) * added / F.col("out_degree")).alias("rank"),
        F.col("rank").alias("previous"),
    )
