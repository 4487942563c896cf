"""Every query with reference SQL, compared with DuckDB over the sf0.01 and the dirty tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from quarry.plans import curve_history, curve_history_sql, link_regions, meter_reports, publishing, ranking, ranking_sql, screening, screening_followup, screening_sql, search_jobs, search_sql, text_jobs
from quarry.streaming import corpus as streaming_corpus
from quarry.streaming import screening as streaming_screening

from .oracle import duck

SQL_DIR = Path(text_jobs.__file__).parent / "sql"


def sql_file(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


CASES = {
    "word_counts": (text_jobs.word_count_job_from, lambda: sql_file("word_counts")),
    "inverted_index": (text_jobs.inverted_index_job_from, lambda: sql_file("inverted_index")),
    "document_lines": (text_jobs.read_documents_from, lambda: sql_file("document_lines")),
    "whitespace_tokens": (text_jobs.whitespace_tokens_from, lambda: sql_file("whitespace_tokens")),
    "index_tokens": (text_jobs.index_tokens_from, lambda: sql_file("index_tokens")),
    "word_count_per_document": (text_jobs.word_count_per_document_from, lambda: sql_file("word_count_per_document")),
    "term_frequency": (text_jobs.term_frequency_from, lambda: sql_file("term_frequency")),
    "document_frequency": (text_jobs.document_frequency_from, lambda: sql_file("document_frequency")),
    "search_postings": (text_jobs.search_postings_from, lambda: sql_file("search_postings")),
    "document_search": (text_jobs.document_search_from, lambda: sql_file("document_search")),
    "postings_chunks": (text_jobs.postings_chunks_from, lambda: sql_file("postings_chunks")),
    "duplicate_base_names": (text_jobs.duplicate_base_names_from, lambda: sql_file("duplicate_base_names")),
    "ranked_search": (search_jobs.ranked_search_from, lambda: search_sql.RANKED_SEARCH_SQL),
    "phrase_search": (search_jobs.phrase_search_from, lambda: search_sql.PHRASE_SEARCH_SQL),
    "document_keywords": (search_jobs.document_keywords_from, lambda: search_sql.DOCUMENT_KEYWORDS_SQL),
    "misspelt_words": (search_jobs.misspelt_words_from, lambda: search_sql.MISSPELT_WORDS_SQL),
    "curve_repair": (curve_history.curve_repair_job_from, lambda: curve_history_sql.CURVE_REPAIR_SQL),
    "load_shift": (curve_history.load_shift_days_from, lambda: curve_history_sql.LOAD_SHIFT_SQL),
    "copied_curves": (curve_history.copied_curves_from, lambda: curve_history_sql.COPIED_CURVES_SQL),
    "findings": (publishing.findings_from, lambda: screening_sql.FINDINGS_SQL),
    "latest_only_findings": (publishing.latest_only_findings_from, lambda: screening_sql.LATEST_ONLY_FINDINGS_SQL),
    "pairs": (screening.pairs_from, lambda: screening_sql.PAIR_PHASES_SQL),
    "verdicts": (screening.verdicts_from, lambda: screening_sql.JUDGE_IMBALANCE_SQL),
    "flagged_meters": (screening.flagged_meters_from, lambda: screening_sql.FLAGGED_METERS_SQL),
    "curves_in_scope": (screening.curves_in_scope_from, lambda: screening_sql.CURVES_IN_SCOPE_SQL),
    "latest_curves": (screening.latest_curves_from, lambda: screening_sql.LATEST_CURVES_SQL),
    "pack_curves": (screening.pack_curves_from, lambda: screening_sql.PACK_CURVES_SQL),
    "stage_counts": (screening.stage_counts_from, lambda: screening_sql.STAGE_COUNTS_SQL),
    "findings_by_org": (meter_reports.findings_by_org_from, lambda: screening_sql.FINDINGS_BY_ORG_SQL),
    "flagged_consumers": (meter_reports.flagged_consumers_from, lambda: screening_sql.FLAGGED_CONSUMERS_SQL),
    "threshold_sweep": (meter_reports.threshold_sweep_from, lambda: screening_sql.THRESHOLD_SWEEP_SQL),
    "terminal_flag_rates": (meter_reports.terminal_flag_rates_from, lambda: screening_sql.TERMINAL_FLAG_RATES_SQL),
    "curve_completeness": (meter_reports.curve_completeness_from, lambda: screening_sql.CURVE_COMPLETENESS_SQL),
    "slot_exceed_profile": (meter_reports.slot_exceed_profile_from, lambda: screening_sql.SLOT_EXCEED_PROFILE_SQL),
    "repeat_offender_meters": (meter_reports.repeat_offender_meters_from, lambda: screening_sql.REPEAT_OFFENDER_METERS_SQL),
    "daily_screening_summary": (meter_reports.daily_screening_summary_from, lambda: screening_sql.DAILY_SCREENING_SUMMARY_SQL),
    "backfill": (meter_reports.backfill_from, lambda: screening_sql.BACKFILL_SQL),
    "point_pair_history": (meter_reports.point_pair_history_from, lambda: screening_sql.POINT_PAIR_HISTORY_SQL),
    "coverage": (screening_followup.screening_coverage_from, lambda: screening_sql.SCREENING_COVERAGE_SQL),
    "register_extract": (screening_followup.register_extract_from, lambda: screening_sql.REGISTER_EXTRACT_SQL),
    "late_curve_impact": (screening_followup.late_curve_impact_from, lambda: screening_sql.LATE_CURVE_IMPACT_SQL),
    "ranking": (ranking.pagerank_job_from, lambda: ranking_sql.PAGERANK_SQL),
    "ranking_literal_stop": (ranking.pagerank_literal_stop_from, lambda: ranking_sql.PAGERANK_LITERAL_STOP_SQL),
    "ranking_resume": (ranking.pagerank_resume_from, lambda: ranking_sql.PAGERANK_RESUME_SQL),
    "adjacency": (ranking.read_adjacency_from, lambda: ranking_sql.READ_ADJACENCY_SQL),
    "rank_state": (ranking.read_rank_state_from, lambda: ranking_sql.READ_RANK_STATE_SQL),
    "page_set": (ranking.page_set_from, lambda: ranking_sql.PAGE_SET_SQL),
    "page_count": (ranking.page_count_from, lambda: ranking_sql.PAGE_COUNT_SQL),
    "rank_step": (ranking.rank_step_from, lambda: ranking_sql.RANK_STEP_SQL),
    "rank_history": (ranking.rank_history_from, lambda: ranking_sql.RANK_HISTORY_SQL),
    "vanishing_pages": (ranking.vanishing_pages_from, lambda: ranking_sql.VANISHING_PAGES_SQL),
    "top_ranked_pages": (ranking.top_ranked_pages_from, lambda: ranking_sql.TOP_RANKED_PAGES_SQL),
    "rank_sources": (ranking.rank_sources_from, lambda: ranking_sql.RANK_SOURCES_SQL),
    "link_regions": (link_regions.link_regions_from, lambda: ranking_sql.LINK_REGIONS_SQL),
    "rank_mass_audit": (ranking.rank_mass_audit_from, lambda: ranking_sql.RANK_MASS_AUDIT_SQL),
    "streaming_word_counts": (streaming_corpus.streaming_word_count_from, lambda: sql_file("word_counts")),
    "streaming_term_frequency": (streaming_corpus.streaming_inverted_index_from, lambda: sql_file("term_frequency")),
    "streaming_verdicts": (streaming_screening.streaming_meter_screening_from, lambda: screening_sql.STREAMING_VERDICTS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


def test_estimates_are_within_their_bounds(spark, sf001):
    con = duck(sf001)
    exact_words = con.execute(f"SELECT count(*) FROM ({sql_file('word_counts')})").fetchone()[0]
    est = text_jobs.approx_distinct_words_from(spark, sf001).first()[0]
    assert abs(est - exact_words) <= 0.02 * exact_words
    exact_pages = con.execute(f"SELECT n_pages FROM ({ranking_sql.PAGE_COUNT_SQL})").fetchone()[0]
    est = ranking.approx_page_count_from(spark, sf001).first()[0]
    assert abs(est - exact_pages) <= 0.02 * exact_pages
    counts = con.execute(f"SELECT word, n FROM ({sql_file('word_counts')}) ORDER BY n DESC, word").fetchall()
    top = dict(tuple(r) for r in text_jobs.top_words_from(spark, sf001).collect())
    exact = dict(counts)
    assert len(top) == 100 and all(top[w] == exact[w] for w in top)
    assert min(top.values()) >= counts[99][1]


def test_quantiles_have_bounded_rank_error(spark, sf001):
    got = {r.q: r.value for r in meter_reports.approx_imbalance_quantiles_from(spark, sf001).collect()}
    con = duck(sf001)
    shares = [
        r[0]
        for r in con.execute(
            f"WITH {screening_sql._ONE_DAY}, {screening_sql._judged()} "
            "SELECT CAST(n_exceed AS DOUBLE) / n_active FROM verdicts WHERE valid AND n_active > 0 ORDER BY 1"
        ).fetchall()
    ]
    m = len(shares)
    assert set(got) == {0.5, 0.9, 0.99}
    for q, value in got.items():
        below = sum(s < value for s in shares)
        at_most = sum(s <= value for s in shares)
        assert below - 0.01 * m <= q * m <= at_most + 0.01 * m
