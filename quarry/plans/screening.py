"""Daily phase-imbalance screening of meter current curves.

For a load day, phase C curves on eligible metering points are paired with their meter's
phase A curves, every pair is judged for A/C imbalance, and flagged meters are published as
findings with their bar code, owning organisation and consumer account, plus a one-row run
record. The day is a join key throughout, so one plan can screen one day, a range of days or
the whole history, each day on its own.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import curves as ops
from quarry.sources.tables import read_catalog_table, read_table

# Codes written on every finding and run record.
MODEL_ID = "djqdmx_gggjbf"
TYPE_CODE = "01"
MODEL_SOURCE = "01"
RUN_OK = "01"
RUN_EXPORT_FAILED = "02"

# Screening scope: metering points of measuring mode '1' and consumers of class '01'.
ELIGIBLE_MEAS_MODE = "1"
CONSUMER_CLASS = "01"

DEFAULT_T = 0.5
DEFAULT_U = 0.3

TABLES = {
    "curves": "phase_curves",
    "points": "metering_points",
    "meters": "meter_assets",
    "consumers": "consumer_accounts",
}

FINDING_COLUMNS = (
    "run_list_no", "record_no", "org_no", "bar_code", "cons_no", "analysis_time",
    "prob_desc", "type_code", "mdl_id", "mdl_source",
)


@dataclass(frozen=True)
class ScreeningRun:
    """Identity of one screening run.

    ``clock`` is the run's start (an aware datetime). ``record_no`` defaults to '02' plus the
    start as yyyyMMddHHmmss, and ``task_no`` to a name-based UUID of the record number, so a
    rerun of the same run carries the same ids.
    """

    day: str
    clock: datetime
    record_no: str | None = None
    task_no: str | None = None
    mdl_id: str = MODEL_ID

    @property
    def stamp(self) -> str:
        return self.clock.astimezone(UTC).strftime("%Y%m%d%H%M%S")

    @property
    def run_list_no(self) -> str:
        return f"02{self.stamp}00"

    @property
    def record(self) -> str:
        return self.record_no or f"02{self.stamp}"

    @property
    def task(self) -> str:
        return self.task_no or uuid.uuid5(uuid.NAMESPACE_OID, self.record).hex

    @property
    def analysis_time(self) -> datetime:
        return self.clock.replace(microsecond=0)


def nightly_run(day: str) -> ScreeningRun:
    """The run that screens ``day`` at 02:00 UTC the morning after it."""
    start = datetime.strptime(day, "%Y%m%d").replace(tzinfo=UTC) + timedelta(days=1, hours=2)
    return ScreeningRun(day=day, clock=start)


@dataclass(frozen=True)
class MeterTables:
    """The four screening inputs."""

    curves: DataFrame
    points: DataFrame
    meters: DataFrame
    consumers: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> MeterTables:
        return cls(**{k: read_table(spark, folder, v) for k, v in TABLES.items()})

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str | None, names: dict[str, str] | None = None) -> MeterTables:
        names = {**TABLES, **(names or {})}
        return cls(**{k: read_catalog_table(spark, database, names[k]) for k in TABLES})


def latest_load_day(curves: DataFrame) -> str:
    """The most recent load day with phase A curves delivered on time (the reports' default).

    Late rows are loaded a day or two after their data day, so the last few ``dt`` values
    may hold only stragglers; a day counts once some curve of it arrived on its own data day.
    If all curves are late, the latest load day serves.
    """
    on_time = (F.col("phase_flag") == F.lit(ops.PHASE_A)) & (
        F.to_date(F.col("dt"), "yyyyMMdd") == F.col("data_date")
    )
    day = curves.agg(F.coalesce(F.max(F.when(on_time, F.col("dt"))), F.max("dt"))).first()[0]
    if day is None:
        raise ValueError("no curves with a load day")
    return day


@dataclass
class Screening:
    """The screening plan for a set of load days (``days=None`` means every day)."""

    tables: MeterTables
    days: list[str] | None = None
    t: float = DEFAULT_T
    u: float = DEFAULT_U
    latest_only: bool = False
    meas_mode: str = ELIGIBLE_MEAS_MODE
    consumer_class: str = CONSUMER_CLASS
    _verdicts: DataFrame | None = field(default=None, repr=False)

    def curves(self, phase: str | None = None) -> DataFrame:
        c = self.tables.curves
        if self.days is not None:
            c = c.where(F.col("dt").isin(*self.days))
        if phase is not None:
            c = c.where(F.col("phase_flag") == F.lit(phase))
        return c

    def eligible(self) -> DataFrame:
        return ops.eligible_points(self.tables.points, self.meas_mode)

    def screened_consumers(self) -> DataFrame:
        return self.tables.consumers.where(F.col("cons_sort_code") == F.lit(self.consumer_class))

    def phase_c(self) -> DataFrame:
        return ops.eligible_phase_c(self.curves(ops.PHASE_C), self.eligible())

    def phase_a_candidates(self) -> DataFrame:
        a = self.curves(ops.PHASE_A)
        return ops.latest_versions(a) if self.latest_only else a

    def phase_a(self) -> DataFrame:
        return ops.matched_phase_a(self.phase_a_candidates(), self.phase_c())

    def in_scope(self) -> DataFrame:
        """Curves of all phases on eligible points, with ``dt`` kept."""
        day_curves = self.curves().select("dt", "id", "phase_flag", "mp_id", "meter_id")
        return day_curves.join(self.eligible().select("mp_id", "cons_id"), "mp_id", "inner")

    def pairs(self) -> DataFrame:
        return ops.pair_phases(self.phase_a_candidates(), self.phase_c())

    def verdicts(self) -> DataFrame:
        """Every pair's verdict with ``dt`` and the A curve's terminal ``a_coll_obj_id``."""
        return ops.judge_pairs(self.pairs(), self.t, self.u, keep=("a_coll_obj_id",))

    def materialized_verdicts(self) -> DataFrame:
        """Verdicts checkpointed once.

        Filtering on ``flagged`` would otherwise be pushed below the projections that compute
        it, evaluating the rule twice; findings, counts and reports all reuse this copy.
        """
        if self._verdicts is None:
            self._verdicts = self.verdicts().checkpoint(eager=True)
        return self._verdicts

    def flagged(self, run: ScreeningRun) -> DataFrame:
        """``dt, meter_id, mp_id, prob_desc, analysis_time`` of every flagged pair."""
        return self.materialized_verdicts().where("flagged").select(
            "dt",
            "meter_id",
            "mp_id",
            ops.evidence().alias("prob_desc"),
            F.lit(run.analysis_time).cast("timestamp").alias("analysis_time"),
        )

    def enriched(self, run: ScreeningRun) -> DataFrame:
        """Flagged pairs with bar code (kept when missing), owning consumer and its account.

        The point and consumer joins are inner: a finding needs an eligible point and a
        consumer of the screened class. Dimension tables grow with the data, so no broadcast
        is forced; adaptive execution broadcasts them at run time when they are small.
        """
        meters = self.tables.meters.select("meter_id", "bar_code")
        points = self.eligible().select("mp_id", "cons_id")
        consumers = self.screened_consumers().select("cons_id", "org_no", "cons_no")
        return (
            self.flagged(run)
            .join(meters, "meter_id", "left")
            .join(points, "mp_id", "inner")
            .join(consumers, "cons_id", "inner")
        )

    def findings(self, run: ScreeningRun, with_day: bool = False) -> DataFrame:
        cols = [
            F.lit(run.run_list_no).alias("run_list_no"),
            F.lit(run.record).alias("record_no"),
            "org_no",
            "bar_code",
            "cons_no",
            "analysis_time",
            "prob_desc",
            F.lit(TYPE_CODE).alias("type_code"),
            F.lit(run.mdl_id).alias("mdl_id"),
            F.lit(MODEL_SOURCE).alias("mdl_source"),
        ]
        return self.enriched(run).select(*(["dt"] if with_day else []), *cols)

    def stage_counts(self) -> DataFrame:
        """``dt, stage, n`` for the five stages after the eligible points, one row per stage and day.

        All but the flagged pairs follow from how many curves of each phase a meter has on a day,
        which one pass over the narrow curve keys counts: its phase A curves stay if it has a phase
        C curve in scope, and each of those makes a pair with every one of them, or one without.
        """
        keys = ["dt", "meter_id", "phase_flag", "mp_id"]
        delivered = self.curves().groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        eligible = self.eligible().groupBy("mp_id").agg(F.count(F.lit(1)).alias("n_points"))
        n, n_points = F.col("n"), F.col("n_points")
        # Of each phase A curve only the latest version counts if only those are paired.
        n_a = F.lit(1) if self.latest_only else n
        meters = delivered.join(eligible, "mp_id", "left").groupBy("dt", "meter_id").agg(
            F.sum(n * n_points).alias("scope"),
            F.coalesce(F.sum(F.when(F.col("phase_flag") == ops.PHASE_A, n_a)), F.lit(0)).alias("a"),
            F.coalesce(F.sum(F.when((F.col("phase_flag") == ops.PHASE_C) & n_points.isNotNull(), n)), F.lit(0)).alias("c"),
        )
        counts = {
            "curves_in_scope": F.col("scope"),
            "phase_a": F.when(F.col("c") > 0, F.col("a")),
            "phase_c": F.col("c"),
            "pairs": F.col("c") * F.greatest(F.col("a"), F.lit(1)),
        }
        days = meters.groupBy("dt").agg(*(F.coalesce(F.sum(v), F.lit(0)).alias(k) for k, v in counts.items()))
        flagged = self.materialized_verdicts().where("flagged").groupBy("dt").agg(F.count(F.lit(1)).alias("flagged"))
        return (
            days.join(flagged, "dt", "left")
            .fillna(0, ["flagged"])
            .unpivot("dt", [*counts, "flagged"], "stage", "n")
        )


def reduce_dimensions(flagged: DataFrame, tables: MeterTables) -> dict[str, DataFrame]:
    """Each register's rows behind the flagged pairs (``dt, meter_id, mp_id``), with their ``dt``.

    Meters and points are those of a flagged pair, consumers those of such points. Several flagged
    pairs do not multiply a row, and a register's own repeated rows are kept.
    """
    def kept(register: DataFrame, behind: DataFrame, key: str) -> DataFrame:
        return register.join(behind.select("dt", key).distinct(), key).select("dt", *register.columns)

    points = kept(tables.points, flagged, "mp_id")
    return {
        TABLES["meters"]: kept(tables.meters, flagged, "meter_id"),
        TABLES["points"]: points,
        TABLES["consumers"]: kept(tables.consumers, points, "cons_id"),
    }


# ---------------------------------------------------------------------------- single-day queries


def _day_screening(spark: SparkSession, folder: str, latest_only: bool = False) -> tuple[Screening, ScreeningRun]:
    tables = MeterTables.from_folder(spark, folder)
    day = latest_load_day(tables.curves)
    return Screening(tables, days=[day], latest_only=latest_only), nightly_run(day)


def pairs_from(spark: SparkSession, folder: str) -> DataFrame:
    screening, _ = _day_screening(spark, folder)
    return screening.pairs().select(*ops.PAIR_COLUMNS)


def verdicts_from(spark: SparkSession, folder: str) -> DataFrame:
    screening, _ = _day_screening(spark, folder)
    return screening.verdicts().select(*ops.VERDICT_COLUMNS)


def flagged_meters_from(spark: SparkSession, folder: str) -> DataFrame:
    screening, run = _day_screening(spark, folder)
    return screening.flagged(run).select("meter_id", "mp_id", "prob_desc", "analysis_time")


def curves_in_scope_from(spark: SparkSession, folder: str) -> DataFrame:
    screening, _ = _day_screening(spark, folder)
    return screening.in_scope().select("id", "phase_flag", "mp_id", "meter_id", "cons_id")


def stage_counts_from(spark: SparkSession, folder: str) -> DataFrame:
    """Six rows ``stage, n`` for the default day, zero for an empty stage."""
    screening, run = _day_screening(spark, folder)
    counts = screening.stage_counts().select("stage", "n")
    n_eligible = screening.eligible().count()
    stages = ["eligible_points", "curves_in_scope", "phase_a", "phase_c", "pairs", "flagged"]
    names = spark.createDataFrame([(s, i) for i, s in enumerate(stages)], "stage string, ord int")
    eligible = spark.createDataFrame([("eligible_points", n_eligible)], "stage string, n bigint")
    return (
        names.join(counts.unionByName(eligible), "stage", "left")
        .select("stage", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    )


def latest_curves_from(spark: SparkSession, folder: str) -> DataFrame:
    return ops.latest_curve_groups(read_table(spark, folder, TABLES["curves"]))


def pack_curves_from(spark: SparkSession, folder: str) -> DataFrame:
    return ops.pack_curves(read_table(spark, folder, TABLES["curves"]))
