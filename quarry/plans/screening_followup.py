"""What happened to every meter after a screening, and what to look at next.

All three jobs screen every load day in one plan, each day on its own: they account for the meters
that were not published, cut the registers down to the flagged meters, and show which findings
change once late curves are counted to the day they were measured on.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import curves as ops
from quarry.plans.publishing import replace_days
from quarry.plans.screening import MeterTables, Screening, ScreeningRun, reduce_dimensions
from quarry.session import work_folder

#: What makes two findings the same, whatever run they come from.
FINDING_KEY = ("org_no", "bar_code", "cons_no", "prob_desc")


def screening_coverage(screening: Screening) -> DataFrame:
    """``dt, meter_id, outcome`` of every meter delivered on a day: how far the screening took it.

    Outcomes from best to worst: ``published``, ``no_consumer`` and ``no_point`` (flagged, but the
    registers lack what a finding needs), ``clear``, ``unreadable`` (no pair with complete series),
    ``no_phase_c``, ``no_phase_a`` and ``out_of_scope`` (phase C on points that are not screened).
    """
    def delivered(phase: str) -> Column:
        return F.coalesce(F.bool_or(F.col("phase_flag") == F.lit(phase)), F.lit(False))

    meters = screening.curves().groupBy("dt", "meter_id").agg(
        delivered(ops.PHASE_A).alias("has_a"), delivered(ops.PHASE_C).alias("has_c")
    )
    consumers = screening.screened_consumers().select("cons_id", F.lit(True).alias("known")).distinct()
    points = screening.eligible().join(consumers, "cons_id", "left").groupBy("mp_id").agg(
        F.coalesce(F.bool_or("known"), F.lit(False)).alias("has_consumer")
    )
    pairs = screening.materialized_verdicts().where("meter_id is not null").select("dt", "meter_id", "mp_id", "valid", "flagged")
    judged = pairs.join(points, "mp_id", "left").groupBy("dt", "meter_id").agg(
        F.bool_or(F.col("flagged") & F.coalesce("has_consumer", F.lit(False))).alias("published"),
        F.bool_or(F.col("flagged") & F.col("has_consumer").isNotNull()).alias("has_point"),
        F.bool_or("flagged").alias("flagged"),
        F.bool_or("valid").alias("valid"),
    )
    outcome = (
        F.when(F.col("published"), "published")
        .when(F.col("has_point"), "no_consumer")
        .when(F.col("flagged"), "no_point")
        .when(F.col("valid"), "clear")
        .when(F.col("valid").isNotNull(), "unreadable")
        .when(~F.col("has_c"), "no_phase_c")
        .when(~F.col("has_a"), "no_phase_a")
        .otherwise("out_of_scope")
    )
    return meters.join(judged, ["dt", "meter_id"], "left").select("dt", "meter_id", outcome.alias("outcome"))


def write_register_extracts(screening: Screening, output: str) -> dict[str, DataFrame]:
    """Store the register rows behind each day's flagged meters and return them by register.

    Every register lies in ``output`` under its name, in one folder per load day. A screening of
    all days replaces everything; one of some days replaces those days, also when nothing is left.
    """
    flagged = screening.materialized_verdicts().where("flagged")
    return {
        register: replace_days(rows, f"{output}/{register}", screening.days)
        for register, rows in reduce_dimensions(flagged, screening.tables).items()
    }


def late_curve_changes(screening: Screening) -> DataFrame:
    """``dt``, the finding key, ``before`` and ``after``: in which run each day's findings are.

    The second run also has the curves measured on that day and delivered later. Pairs are made
    within a meter, so only meters with such curves are screened again.
    """
    run = ScreeningRun(day="", clock=datetime.now(UTC))  # its times are not part of the key
    curves = screening.curves()
    late = late_curves(curves)
    touched = late.select("dt", "meter_id").distinct()
    again = curves.unionByName(late).join(touched, ["dt", "meter_id"], "left_semi")
    tables = MeterTables(again, screening.tables.points, screening.tables.meters, screening.tables.consumers)
    second = Screening(tables, None, screening.t, screening.u, screening.latest_only)
    key = ["dt", *FINDING_KEY]
    first = screening.enriched(run).join(touched.withColumn("touched", F.lit(True)), ["dt", "meter_id"], "left")
    runs = first.select(*key, F.lit(True).alias("before"), F.col("touched").isNull().alias("after")).union(
        second.enriched(run).select(*key, F.lit(False), F.lit(True))
    )
    return runs.groupBy(*key).agg(F.bool_or("before").alias("before"), F.bool_or("after").alias("after"))


def late_curves(curves: DataFrame) -> DataFrame:
    """Curves delivered after the day they were measured on, with that day as ``dt``.

    Only days on which something was delivered, since no other day has a run to compare with.
    """
    measured = F.date_format("data_date", "yyyyMMdd")
    late = curves.where(measured < F.col("dt")).withColumn("dt", measured)
    return late.join(curves.select("dt").distinct(), "dt", "left_semi").select(*curves.columns)


# ---------------------------------------------------------------------------- queries


def screening_coverage_from(spark: SparkSession, folder: str) -> DataFrame:
    return screening_coverage(Screening(MeterTables.from_folder(spark, folder)))


def register_extract_from(
    spark: SparkSession, folder: str, days: list[str] | None = None, output: str | None = None
) -> DataFrame:
    """Store the reduced registers and list ``dt, register, id, n_rows`` of what they hold."""
    screening = Screening(MeterTables.from_folder(spark, folder), days=days)
    extracts = write_register_extracts(screening, output or work_folder(spark, "register-extract"))
    ids = {"meter_assets": "meter_id", "metering_points": "mp_id", "consumer_accounts": "cons_id"}
    counts = [
        extracts[register].groupBy("dt", F.lit(register).alias("register"), F.col(key).alias("id"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        for register, key in ids.items()
    ]
    return counts[0].union(counts[1]).union(counts[2])


def late_curve_impact_from(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Per load day: late curves, findings, and how many findings they add and remove.

    All findings are stored in ``output`` with their day, by default in a new shared
    work folder, beside those that stay: ``before`` alone is a lost one, ``after`` alone a gained one.
    """
    screening = Screening(MeterTables.from_folder(spark, folder), latest_only=True)
    curves = screening.tables.curves
    output = output or work_folder(spark, "late-curve-impact")
    changes = late_curve_changes(screening)
    changes.write.mode("overwrite").parquet(output)
    changes = spark.read.schema(changes.schema).parquet(output)
    found = changes.groupBy("dt").agg(
        F.count_if("before").alias("findings"),
        F.count_if(F.col("after") & ~F.col("before")).alias("gained"),
        F.count_if(F.col("before") & ~F.col("after")).alias("lost"),
    )
    late = late_curves(curves.select("dt", "data_date")).groupBy("dt").agg(F.count(F.lit(1)).alias("late_curves"))
    days = curves.select("dt").distinct().join(late, "dt", "left").join(found, "dt", "left")
    return days.select("dt", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("late_curves", "findings", "gained", "lost")))
