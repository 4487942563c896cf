"""Publishing a screening run: result tables, the run record and the database export.

A run replaces its findings table, builds a one-row run record (also when nothing was found),
replaces the run-record table, and can append both to an external database. A failed findings
export is recorded as run result '02'; a failed run-record export raises.

Backfills write tables partitioned by load day, so a failed day can be screened again alone and
replaces only its own partition.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.screening import (
    DEFAULT_T,
    DEFAULT_U,
    FINDING_COLUMNS,
    MODEL_ID,
    RUN_EXPORT_FAILED,
    RUN_OK,
    MeterTables,
    Screening,
    ScreeningRun,
    latest_load_day,
    nightly_run,
)
from quarry.session import work_folder

RUN_RECORD_COLUMNS = (
    "record_no", "task_no", "start_time", "end_time", "run_result", "abnormal_cons_cnt",
    "mdl_id", "data_stat_time", "data_end_time", "run_desc",
)


def day_bounds(day: Column) -> tuple[Column, Column]:
    """Start (00:00:00) and end (23:59:59) of a ``yyyyMMdd`` day in the session time zone."""
    start = F.to_timestamp(day, "yyyyMMdd")
    return start, start + F.expr("INTERVAL 23 HOURS 59 MINUTES 59 SECONDS")


def run_record(findings: DataFrame, run: ScreeningRun, export_failed: bool, end_time: datetime | None = None) -> DataFrame:
    """The one-row audit record of a run: it counts finding rows, not distinct consumers.

    A global aggregate always yields one row, so a run without findings records 0.
    ``end_time`` defaults to the moment the record is computed, to the second.
    """
    start, end = day_bounds(F.lit(run.day))
    finished = F.lit(end_time).cast("timestamp") if end_time else F.date_trunc("second", F.current_timestamp())
    return findings.agg(F.count(F.lit(1)).alias("abnormal_cons_cnt")).select(
        F.lit(run.record).alias("record_no"),
        F.lit(run.task).alias("task_no"),
        F.lit(run.analysis_time).cast("timestamp").alias("start_time"),
        finished.alias("end_time"),
        F.lit(RUN_EXPORT_FAILED if export_failed else RUN_OK).alias("run_result"),
        F.col("abnormal_cons_cnt").cast("bigint"),
        F.lit(run.mdl_id).alias("mdl_id"),
        start.alias("data_stat_time"),
        end.alias("data_end_time"),
        F.lit("").alias("run_desc"),
    )


#: Appends rows to an external store, ``findings`` or ``run_record``; False if that failed.
Export = Callable[[DataFrame, str], bool]


@dataclass
class Published:
    """What a run stored, read back."""

    findings: DataFrame
    run_record: DataFrame
    stage_counts: DataFrame


def _replaced(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_day(screening: Screening, run: ScreeningRun, output: str, export: Export | None = None) -> Published:
    """Screen ``run.day`` and replace the tables ``findings``, ``run_record`` and ``stage_counts``.

    They lie in the folder ``output``. With ``export``, findings and record are also appended to
    an external store: failed findings give the run result '02', a failed record raises.
    """
    findings = _replaced(screening.findings(run), f"{output}/findings")
    export_failed = export is not None and not export(findings, "findings")
    record = _replaced(run_record(findings, run, export_failed), f"{output}/run_record")
    if export is not None and not export(record, "run_record"):
        raise RuntimeError(f"run record {run.record} could not be exported")
    counts = screening.stage_counts().select("stage", F.col("n").cast("bigint").alias("n"))
    eligible = screening.eligible().agg(F.lit("eligible_points").alias("stage"), F.count("*").alias("n"))
    return Published(findings, record, _replaced(counts.union(eligible), f"{output}/stage_counts"))


def published_day_from(
    spark: SparkSession,
    folder: str,
    day: str | None = None,
    t: float = DEFAULT_T,
    u: float = DEFAULT_U,
    clock: datetime | None = None,
    record_no: str | None = None,
    output: str | None = None,
    export: Export | None = None,
    latest_only: bool = False,
) -> Published:
    """Publish one day of a table folder: by default the latest, to a new shared work folder."""
    tables = MeterTables.from_folder(spark, folder)
    day = day or latest_load_day(tables.curves)
    run = ScreeningRun(day=day, clock=clock or nightly_run(day).clock, record_no=record_no)
    screening = Screening(tables, days=[day], t=t, u=u, latest_only=latest_only)
    return publish_day(screening, run, output or work_folder(spark, "screening"), export)


def findings_from(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Publish a day's screening and return its findings; options as in ``published_day_from``."""
    return published_day_from(spark, folder, **options).findings


def latest_only_findings_from(spark: SparkSession, folder: str, **options) -> DataFrame:
    """The same with only the latest version of each phase A curve."""
    return published_day_from(spark, folder, latest_only=True, **options).findings


def run_record_from(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Publish a day's screening and return its run record."""
    return published_day_from(spark, folder, **options).run_record


def backfill_findings(screening: Screening, clock: datetime) -> DataFrame:
    """Findings of every screened day in one plan: ``dt`` plus the finding columns.

    The day is a join key of the pairing, so all days run together without a driver loop.
    All days share the run clock; each day's ``record_no`` is '02', the clock and the day.
    """
    run = ScreeningRun(day="", clock=clock)
    rows = screening.findings(run, with_day=True)
    return rows.withColumn("record_no", F.concat(F.lit(run.record), F.col("dt")))


def backfill_run_records(screening: Screening, findings: DataFrame, clock: datetime) -> DataFrame:
    """One run record per load day, days without findings included."""
    stamp = clock.astimezone(UTC).strftime("%Y%m%d%H%M%S")
    days = screening.curves().select("dt").distinct()
    counts = findings.groupBy("dt").agg(F.count(F.lit(1)).alias("n"))
    start, end = day_bounds(F.col("dt"))
    record_no = F.concat(F.lit(f"02{stamp}"), F.col("dt"))
    return days.join(counts, "dt", "left").select(
        "dt",
        record_no.alias("record_no"),
        F.md5(record_no).alias("task_no"),
        F.lit(clock.replace(microsecond=0)).cast("timestamp").alias("start_time"),
        F.date_trunc("second", F.current_timestamp()).alias("end_time"),
        F.lit(RUN_OK).alias("run_result"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("abnormal_cons_cnt"),
        F.lit(MODEL_ID).alias("mdl_id"),
        start.alias("data_stat_time"),
        end.alias("data_end_time"),
        F.lit("").alias("run_desc"),
    )


def replace_days(rows: DataFrame, path: str, days: list[str] | None) -> DataFrame:
    """Replace ``days`` of the table in ``path``, one folder per load day, and return the whole table.

    A day without rows ends up empty and other days stay as they are; ``None`` replaces all days.
    Folders are named ``day=<dt>``, and the files keep ``dt`` as text.
    """
    spark = rows.sparkSession
    if days is None:
        rows.withColumn("day", F.col("dt")).write.mode("overwrite").partitionBy("day").parquet(path)
    elif days:
        rows = rows.where(F.col("dt").isin(days)).checkpoint(eager=True)  # computed once, not for every day
    for day in days or []:
        rows.where(F.col("dt") == day).write.mode("overwrite").parquet(f"{path}/day={day}")
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def publish_backfill(
    screening: Screening, clock: datetime, output: str, export: Export | None = None
) -> tuple[DataFrame, DataFrame]:
    """Screen every load day of ``screening`` alone and store ``findings`` and ``run_record`` by day.

    A screening of some days replaces only these in ``output``, so a failed day can be run again. With
    ``export``, each day's findings and record are also appended to an external store: failed
    findings give that day's record the run result '02', a failed record raises once all days are stored.
    Returns both tables with all days that ``output`` holds.
    """
    findings = backfill_findings(screening, clock).select("dt", *FINDING_COLUMNS)
    findings = replace_days(findings, f"{output}/findings", screening.days)
    records = backfill_run_records(screening, findings, clock).checkpoint(eager=True)
    if export is None:
        return findings, replace_days(records, f"{output}/run_record", screening.days)
    days = [row.dt for row in records.select("dt").orderBy("dt").collect()]
    failed = [day for day in days if not export(findings.where(F.col("dt") == day), "findings")]
    result = F.when(F.col("dt").isin(failed), RUN_EXPORT_FAILED).otherwise(F.col("run_result"))
    records = records.withColumn("run_result", result)
    stored = replace_days(records, f"{output}/run_record", screening.days)
    lost = [day for day in days if not export(stored.where(F.col("dt") == day), "run_record")]
    if lost:
        raise RuntimeError(f"run records of {', '.join(lost)} could not be exported")
    return findings, stored


def write_by_day(df: DataFrame, table: str, days: list[str]) -> None:
    """Replace the partitions of ``days`` in a catalog table partitioned by ``dt``.

    A day without rows ends up empty; other days stay as they are.
    """
    spark: SparkSession = df.sparkSession
    df = df.where(F.col("dt").isin(days)).checkpoint(eager=True)  # computed once, not for every day
    if not spark.catalog.tableExists(table):
        df.write.partitionBy("dt").saveAsTable(table)
        return
    columns = spark.table(table).columns
    for day in days:
        rows = df.where(F.col("dt") == day).select(*(c for c in columns if c != "dt"))
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (dt = '{day}') SELECT * FROM {{rows}}", rows=rows)
