"""Reference SQL (DuckDB dialect) for the link-graph queries, over the raw tables as views.

The ranking rounds are unrolled into materialized CTEs (one per round, up to the round
limit); the stopping rule then picks the last round from the per-round summaries.
"""

from __future__ import annotations

ROUND_LIMIT = 100

# Adjacency lines cut at tabs: the page, then the non-empty link fields.
_LINES = """lines AS (
  SELECT f[1] AS page, list_filter(f[2:], lambda x: x <> '') AS links
  FROM (SELECT string_split(line, chr(9)) AS f FROM link_lines)
), edges AS (
  SELECT page AS src, unnest(links) AS dst FROM lines
)"""

_STATS = """stats AS (
  SELECT page, bool_or(listed) AS listed, bool_or(has_links) AS ranked, sum(incoming) AS in_links
  FROM (
    SELECT page, true AS listed, len(links) > 0 AS has_links, 0 AS incoming FROM lines
    UNION ALL SELECT dst, false, false, 1 FROM edges
  ) GROUP BY page
)"""

READ_ADJACENCY_SQL = f"""WITH {_LINES}
SELECT page, list_sort(flatten(list(links))) AS links, count(*) AS n_lines FROM lines GROUP BY page"""

PAGE_SET_SQL = f"""WITH {_LINES}, {_STATS}
SELECT page, listed, ranked FROM stats"""

PAGE_COUNT_SQL = f"""WITH {_LINES}, {_STATS}
SELECT count(*) AS n_pages, count(*) FILTER (WHERE listed) AS n_listed,
       count(*) FILTER (WHERE ranked) AS n_ranked, CAST(coalesce(sum(in_links), 0) AS BIGINT) AS n_links
FROM stats"""

VANISHING_PAGES_SQL = f"""WITH {_LINES}, {_STATS}
SELECT page, CASE WHEN listed THEN 'no_links' ELSE 'target_only' END AS reason,
       CAST(in_links AS BIGINT) AS in_links
FROM stats WHERE NOT ranked"""

_GRAPH = f"""{_LINES}, deg AS (
  SELECT src AS page, count(*) AS out_degree FROM edges GROUP BY src
), n AS (
  SELECT count(*) AS n FROM (SELECT page FROM lines UNION SELECT dst FROM edges)
)"""

RANK_STEP_SQL = f"""WITH {_GRAPH}, mass AS (
  SELECT e.dst AS page, sum(CAST(1.0 AS DOUBLE) / d.out_degree) AS mass
  FROM edges e JOIN deg d ON d.page = e.src GROUP BY e.dst
)
SELECT d.page, d.out_degree, coalesce(m.mass, 0.0) AS mass,
       CAST(0.15 AS DOUBLE) / (SELECT n FROM n) + CAST(0.85 AS DOUBLE) * coalesce(m.mass, 0.0) / d.out_degree AS rank
FROM deg d LEFT JOIN mass m ON m.page = d.page"""


def _rounds(first: int, count: int) -> str:
    """Materialized CTEs r<k> for rounds first..first+count-1 from r<first-1>, plus summaries."""
    parts = []
    for k in range(first, first + count):
        parts.append(
            f"""r{k} AS MATERIALIZED (
  SELECT d.page, d.out_degree,
         CAST(0.15 AS DOUBLE) / (SELECT n FROM n) + CAST(0.85 AS DOUBLE) * coalesce(m.mass, 0.0) / d.out_degree AS rank,
         p.rank AS prev
  FROM deg d JOIN r{k - 1} p ON p.page = d.page
  LEFT JOIN (SELECT e.dst AS page, sum(q.rank / q.out_degree) AS mass
             FROM edges e JOIN r{k - 1} q ON q.page = e.src GROUP BY e.dst) m ON m.page = d.page
), s{k} AS (
  SELECT {k} AS round_no, count(*) AS n_ranked, count(*) FILTER (WHERE abs(rank - prev) < 0.001) AS n_converged,
         sum(rank) AS rank_sum, max(abs(rank - prev)) AS max_change FROM r{k}
)"""
        )
    summaries = " UNION ALL ".join(f"SELECT * FROM s{k}" for k in range(first, first + count))
    finals = " UNION ALL ".join(f"SELECT {k} AS round_no, page, rank FROM r{k}" for k in range(first, first + count))
    return ",\n".join(parts) + f""",
history AS ({summaries}),
all_ranks AS ({finals})"""


def _ranking(stop: str, first: int = 1, count: int = ROUND_LIMIT) -> str:
    return f"""{_rounds(first, count)},
last AS (
  SELECT coalesce(min(round_no) FILTER (WHERE {stop}), max(round_no)) AS round_no FROM history
)"""


_START = "r0 AS MATERIALIZED (SELECT page, out_degree, CAST(1.0 AS DOUBLE) AS rank FROM deg)"

PAGERANK_SQL = f"""WITH {_GRAPH}, {_START}, {_ranking('n_converged = n_ranked')}
SELECT page, rank, CAST(round_no AS INTEGER) AS round_no FROM all_ranks WHERE round_no = (SELECT round_no FROM last)"""

PAGERANK_LITERAL_STOP_SQL = f"""WITH {_GRAPH}, {_START}, {_ranking('n_converged >= 4')}
SELECT page, rank, CAST(round_no AS INTEGER) AS round_no FROM all_ranks WHERE round_no = (SELECT round_no FROM last)"""

RANK_HISTORY_SQL = f"""WITH {_GRAPH}, {_START}, {_ranking('n_converged = n_ranked')}
SELECT CAST(round_no AS INTEGER) AS round_no, n_ranked, n_converged, rank_sum, max_change
FROM history WHERE round_no <= (SELECT round_no FROM last)"""

TOP_RANKED_PAGES_SQL = f"""WITH {_GRAPH}, {_START}, {_ranking('n_converged = n_ranked')}
SELECT CAST(row_number() OVER (ORDER BY rank DESC, page) AS INTEGER) AS pos, page, rank
FROM all_ranks WHERE round_no = (SELECT round_no FROM last)
ORDER BY rank DESC, page LIMIT 100"""

RANK_SOURCES_SQL = f"""WITH {_GRAPH}, {_START}, {_ranking('n_converged = n_ranked')},
before AS (
  SELECT page, rank FROM (SELECT 0 AS round_no, page, rank FROM r0 UNION ALL SELECT * FROM all_ranks)
  WHERE round_no = (SELECT round_no FROM last) - 1
)
SELECT e.dst AS page, e.src AS source, count(*) AS n_links,
       CAST(0.85 AS DOUBLE) * count(*) * any_value(b.rank) / (any_value(s.out_degree) * any_value(t.out_degree)) AS gain
FROM edges e JOIN deg s ON s.page = e.src JOIN deg t ON t.page = e.dst JOIN before b ON b.page = e.src
GROUP BY e.dst, e.src"""

# Snapshot lines cut at tabs: page, rank text, then the non-empty link fields.
_SNAPSHOT_LINES = r"""snap AS (
  SELECT round_no, f[1] AS page, f[2] AS rank_text, list_filter(f[3:], lambda x: x <> '') AS links,
         CASE WHEN regexp_full_match(f[2], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(TRY_CAST(f[2] AS DOUBLE))
              THEN TRY_CAST(f[2] AS DOUBLE) END AS rank
  FROM (SELECT round_no, string_split(line, chr(9)) AS f FROM rank_snapshots)
)"""

READ_RANK_STATE_SQL = f"""WITH {_SNAPSHOT_LINES}
SELECT round_no, page, rank, links FROM snap WHERE rank IS NOT NULL"""

_RESUME_GRAPH = f"""{_SNAPSHOT_LINES}, latest AS (
  SELECT * FROM snap WHERE round_no = (SELECT max(round_no) FROM rank_snapshots)
), kept AS (
  SELECT * FROM latest WHERE rank IS NOT NULL
), edges AS (
  SELECT page AS src, unnest(links) AS dst FROM kept
), deg AS (
  SELECT src AS page, count(*) AS out_degree FROM edges GROUP BY src
), listed AS (
  SELECT f[1] AS page, list_filter(f[2:], lambda x: x <> '') AS links
  FROM (SELECT string_split(line, chr(9)) AS f FROM link_lines)
), n AS (
  SELECT count(*) AS n FROM (SELECT page FROM listed UNION SELECT unnest(links) FROM listed)
), r0 AS MATERIALIZED (
  SELECT d.page, d.out_degree, max(k.rank) AS rank FROM deg d JOIN kept k ON k.page = d.page
  GROUP BY d.page, d.out_degree
)"""

PAGERANK_RESUME_SQL = f"""WITH {_RESUME_GRAPH}, {_ranking('n_converged = n_ranked')}
SELECT page, rank, CAST(round_no + (SELECT max(round_no) FROM rank_snapshots) AS INTEGER) AS round_no
FROM all_ranks WHERE round_no = (SELECT round_no FROM last)"""

RANK_MASS_AUDIT_SQL = f"""WITH {_SNAPSHOT_LINES}, kept AS (
  SELECT * FROM snap WHERE rank IS NOT NULL
), senders AS (
  SELECT round_no, page, max(rank) AS rank, sum(len(links)) AS out_degree
  FROM kept GROUP BY round_no, page HAVING sum(len(links)) > 0
), sent AS (
  SELECT k.round_no, unnest(k.links) AS dst, s.rank / s.out_degree AS share
  FROM kept k JOIN senders s ON s.round_no = k.round_no AND s.page = k.page
), lost AS (
  SELECT round_no, CAST(sum(CAST(share AS DECIMAL(38,18))) AS DOUBLE) AS lost_mass FROM sent
  WHERE NOT EXISTS (SELECT 1 FROM senders s WHERE s.round_no = sent.round_no AND s.page = sent.dst)
  GROUP BY round_no
), totals AS (
  SELECT round_no, count(*) AS n_ranked, sum(out_degree) AS n_links,
         CAST(sum(CAST(rank AS DECIMAL(38,18))) AS DOUBLE) AS rank_sum
  FROM senders GROUP BY round_no
), bad AS (
  SELECT round_no, count(*) AS n_unreadable FROM snap WHERE rank IS NULL GROUP BY round_no
)
SELECT r.round_no, coalesce(t.n_ranked, 0) AS n_ranked, coalesce(t.n_links, 0) AS n_links,
       coalesce(b.n_unreadable, 0) AS n_unreadable, coalesce(t.rank_sum, 0.0) AS rank_sum,
       coalesce(l.lost_mass, 0.0) AS lost_mass,
       CASE WHEN coalesce(t.rank_sum, 0.0) > 0 THEN coalesce(l.lost_mass, 0.0) / t.rank_sum END AS lost_share
FROM (SELECT DISTINCT round_no FROM rank_snapshots) r
LEFT JOIN totals t USING (round_no) LEFT JOIN bad b USING (round_no) LEFT JOIN lost l USING (round_no)"""

LINK_REGIONS_SQL = f"""WITH RECURSIVE {_LINES}, links AS (
  SELECT DISTINCT src, dst FROM edges WHERE src <> dst
), pages AS (
  SELECT page FROM lines UNION SELECT dst FROM edges
), reach(a, b) AS (
  SELECT page, page FROM pages UNION SELECT a, dst FROM reach JOIN links ON src = b
), groups AS (
  SELECT x.a AS page, min(x.b) AS group_page, count(*) AS n_pages
  FROM reach x JOIN reach y ON y.a = x.b AND y.b = x.a GROUP BY x.a
), core AS (
  SELECT group_page AS c FROM groups ORDER BY n_pages DESC, group_page LIMIT 1
)
SELECT page, group_page, n_pages,
       CASE WHEN group_page = c THEN 'core' WHEN (page, c) IN (SELECT (a, b) FROM reach) THEN 'in'
            WHEN (c, page) IN (SELECT (a, b) FROM reach) THEN 'out' ELSE 'other' END AS region
FROM groups, core"""
