"""Reports over the meter screening: per-day summaries, clusters, thresholds and data quality.

Single-day reports use the default day of ``screening.latest_load_day``; whole-history reports
screen every load day in one plan, the day being a grouping and join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import curves as ops
from quarry.plans import publishing
from quarry.plans.screening import (
    DEFAULT_T,
    TABLES,
    MeterTables,
    Screening,
    latest_load_day,
    nightly_run,
)
from quarry.session import work_folder
from quarry.sources.tables import read_table

# Grid of the threshold sweep: gap thresholds t and share thresholds u.
SWEEP_T = (0.3, 0.4, 0.5, 0.6, 0.7)
SWEEP_U = (0.1, 0.2, 0.3, 0.4, 0.5)
QUANTILES = (0.5, 0.9, 0.99)
REPEAT_MIN_DAYS = 3
STAGES = ("eligible_points", "curves_in_scope", "phase_a", "phase_c", "pairs", "flagged")


def _one_day(spark: SparkSession, folder: str) -> tuple[Screening, object]:
    tables = MeterTables.from_folder(spark, folder)
    day = latest_load_day(tables.curves)
    return Screening(tables, days=[day]), nightly_run(day)


def findings_by_org_from(spark: SparkSession, folder: str) -> DataFrame:
    """Per owning organisation: finding rows, distinct consumers and rows without bar code."""
    screening, run = _one_day(spark, folder)
    return screening.findings(run).groupBy("org_no").agg(
        F.count(F.lit(1)).alias("n_findings"),
        F.count_distinct("cons_no").alias("n_consumers"),
        F.count_if(F.col("bar_code").isNull()).alias("n_null_bar_code"),
    )


def flagged_consumers_from(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct consumers behind the day's findings, with their finding rows and bar codes."""
    screening, run = _one_day(spark, folder)
    return screening.findings(run).groupBy("org_no", "cons_no").agg(
        F.count(F.lit(1)).alias("n_findings"), F.count_distinct("bar_code").alias("n_bar_codes")
    )


def threshold_sweep_from(spark: SparkSession, folder: str) -> DataFrame:
    """Valid and flagged pair counts for every (t, u) of the grid, in one pass over the pairs."""
    screening, _ = _one_day(spark, folder)
    profile = ops.pair_profile(screening.pairs(), SWEEP_T)
    counts = [F.count_if("valid").alias("n_valid")]
    for i, _t in enumerate(SWEEP_T):
        for j, u in enumerate(SWEEP_U):
            flagged = F.col("valid") & (F.col(f"n_exceed_{i}") >= F.col("n_active") * F.lit(float(u)))
            counts.append(F.count_if(F.coalesce(flagged, F.lit(False))).alias(f"f_{i}_{j}"))
    totals = profile.agg(*counts)
    grid = F.array(
        *[
            F.struct(F.lit(float(t)).alias("t"), F.lit(float(u)).alias("u"), F.col(f"f_{i}_{j}").alias("n_flagged"))
            for i, t in enumerate(SWEEP_T)
            for j, u in enumerate(SWEEP_U)
        ]
    )
    return totals.select("n_valid", F.explode(grid).alias("g")).select(
        "g.t", "g.u", "n_valid", F.col("g.n_flagged").alias("n_flagged")
    )


def terminal_flag_rates_from(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs, valid and flagged pairs per collection terminal of the A curve."""
    screening, _ = _one_day(spark, folder)
    verdicts = screening.materialized_verdicts()
    return verdicts.groupBy(F.col("a_coll_obj_id").alias("coll_obj_id")).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if("valid").alias("n_valid"),
        F.count_if("flagged").alias("n_flagged"),
    ).select(
        "coll_obj_id", "n_pairs", "n_valid", "n_flagged",
        F.when(F.col("n_valid") > 0, F.col("n_flagged") / F.col("n_valid")).alias("flagged_share"),
    )


def curve_completeness_from(spark: SparkSession, folder: str) -> DataFrame:
    return ops.curve_quality(read_table(spark, folder, TABLES["curves"]))


def slot_exceed_profile_from(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly 96 rows: how many valid pairs are active, and exceed t, at each slot."""
    screening, _ = _one_day(spark, folder)
    profile = ops.slot_profile(screening.pairs(), DEFAULT_T)
    slots = spark.range(1, 97).select(F.col("id").cast("int").alias("slot"))
    return slots.join(profile, "slot", "left").select(
        "slot",
        F.coalesce("n_active", F.lit(0)).cast("bigint").alias("n_active"),
        F.coalesce("n_exceed", F.lit(0)).cast("bigint").alias("n_exceed"),
    )


def approx_imbalance_quantiles_from(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles (relative rank error 1e-4) of n_exceed / n_active over valid pairs."""
    screening, _ = _one_day(spark, folder)
    shares = screening.materialized_verdicts().where(F.col("valid") & (F.col("n_active") > 0)).select(
        (F.col("n_exceed") / F.col("n_active")).alias("share")
    )
    values = shares.agg(F.percentile_approx("share", list(QUANTILES), 10000).alias("v"))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    return values.where(F.col("v").isNotNull()).select(
        F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("value"))).alias("p")
    ).select(F.col("p.q").alias("q"), F.col("p.value").alias("value"))


# ---------------------------------------------------------------------------- whole history


def _all_days(spark: SparkSession, folder: str) -> Screening:
    return Screening(MeterTables.from_folder(spark, folder), days=None)


def repeat_offender_meters_from(spark: SparkSession, folder: str, min_days: int = REPEAT_MIN_DAYS) -> DataFrame:
    """Meters flagged on at least ``min_days`` distinct load days."""
    flagged_days = (
        _all_days(spark, folder).materialized_verdicts().where("flagged").select("meter_id", "dt").distinct()
    )
    return (
        flagged_days.groupBy("meter_id")
        .agg(F.count(F.lit(1)).alias("days_flagged"), F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"))
        .where(F.col("days_flagged") >= min_days)
    )


def daily_screening_summary_from(spark: SparkSession, folder: str) -> DataFrame:
    """One row per load day: the six stage counts, valid pairs and findings."""
    screening = _all_days(spark, folder)
    tables = screening.tables
    days = tables.curves.select("dt").distinct()
    per_stage = screening.stage_counts().groupBy("dt").pivot("stage", list(STAGES[1:])).agg(F.first("n"))
    valid = screening.materialized_verdicts().where("valid").groupBy("dt").agg(F.count(F.lit(1)).alias("valid_pairs"))
    day0 = latest_load_day(tables.curves)
    findings = publishing.backfill_findings(screening, nightly_run(day0).clock)
    found = findings.groupBy("dt").agg(F.count(F.lit(1)).alias("findings"))
    n_eligible = screening.eligible().count()
    out = days.join(per_stage, "dt", "left").join(valid, "dt", "left").join(found, "dt", "left")
    zero = F.lit(0)
    return out.select(
        "dt",
        F.lit(n_eligible).cast("bigint").alias("eligible_points"),
        *[F.coalesce(F.col(s), zero).cast("bigint").alias(s) for s in ("curves_in_scope", "phase_a", "phase_c", "pairs")],
        F.coalesce(F.col("valid_pairs"), zero).cast("bigint").alias("valid_pairs"),
        F.coalesce(F.col("flagged"), zero).cast("bigint").alias("flagged"),
        F.coalesce(F.col("findings"), zero).cast("bigint").alias("findings"),
    )


def backfill_from(
    spark: SparkSession,
    folder: str,
    days: list[str] | None = None,
    output: str | None = None,
    export: publishing.Export | None = None,
) -> DataFrame:
    """Findings of every load day (or of ``days``), each day screened alone, under one clock.

    Stores ``findings`` and one ``run_record`` row per day, by default in a new shared work folder.
    Given ``days`` and the ``output`` of an earlier backfill, only these days are replaced in it.
    """
    screening = Screening(MeterTables.from_folder(spark, folder), days=days)
    clock = nightly_run(latest_load_day(screening.tables.curves)).clock
    output = output or work_folder(spark, "screening-backfill")
    findings, _ = publishing.publish_backfill(screening, clock, output, export)
    return findings if days is None else findings.where(F.col("dt").isin(days))


def point_pair_history(screening: Screening) -> DataFrame:
    """Per eligible point (the phase C curve's) and load day: pairs, verdicts and flagged streak.

    ``max_exceed_share`` is the largest share of exceeding slots among the day's valid pairs
    with an active slot. ``flagged_run`` counts consecutive calendar days, ending on this one,
    on which the point had a flagged pair (0 when it had none). The streak windows hold one
    point's days, so their size is bounded by the length of the history, never by the number
    of points.
    """
    verdicts = ops.judge_pairs(screening.pairs(), screening.t, screening.u, keep=("c_mp_id",))
    share = F.when(F.col("valid") & (F.col("n_active") > 0), F.col("n_exceed") / F.col("n_active"))
    daily = verdicts.groupBy(F.col("c_mp_id").alias("mp_id"), "dt").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if("valid").alias("n_valid"),
        F.count_if("flagged").alias("n_flagged"),
        F.max(share).alias("max_exceed_share"),
    )
    marked = with_flagged_run(daily)
    return marked.select(
        "mp_id",
        "dt",
        F.col("n_pairs").cast("bigint").alias("n_pairs"),
        F.col("n_valid").cast("bigint").alias("n_valid"),
        F.col("n_flagged").cast("bigint").alias("n_flagged"),
        "max_exceed_share",
        "flagged_run",
    )


def with_flagged_run(daily: DataFrame) -> DataFrame:
    """Add ``flagged_run`` to rows ``mp_id, dt (yyyyMMdd), n_flagged``, at most one per point and day.

    Consecutive flagged calendar days share the difference between the day number and the
    running count of flagged days, which labels each streak without any self-join.
    """
    is_flagged = F.col("n_flagged") > 0
    upto_now = Window.partitionBy("mp_id").orderBy("dt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    day_number = F.unix_date(F.to_date(F.col("dt"), "yyyyMMdd"))
    marked = daily.withColumn("_streak", day_number - F.sum(is_flagged.cast("int")).over(upto_now))
    in_streak = (
        Window.partitionBy("mp_id", is_flagged, "_streak")
        .orderBy("dt")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    run = F.when(is_flagged, F.count(F.lit(1)).over(in_streak)).otherwise(F.lit(0)).cast("int")
    return marked.withColumn("flagged_run", run).drop("_streak")


def point_pair_history_from(spark: SparkSession, folder: str) -> DataFrame:
    """The point-by-day verdict history over every load day in the curves."""
    return point_pair_history(_all_days(spark, folder))
