"""Jobs over the whole curve history of a table folder: repair, load shifts and copied curves.

The imbalance screening judges complete curves of two phases. These jobs cover what it misses:
curves with a missing reading, loads that fall on all phases at once, and readings that are copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import curve_history as ops
from quarry.plans.screening import TABLES
from quarry.session import work_folder
from quarry.sources.tables import read_table

REPAIRED_COLUMNS = ("data_date", "phase_flag", "mp_id", "meter_id", "id", "readings", "n_older", "n_filled", "n_missing")


def repaired_curves(spark: SparkSession, folder: str) -> DataFrame:
    return ops.repair_curves(read_table(spark, folder, TABLES["curves"]))


def curve_repair_job_from(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Repair all curves and store them for the screening; returns them with what was repaired.

    ``output`` (by default a new shared work folder) receives ``repairs``, the returned rows, and the
    curves as a table folder has them, so that a screening of ``output`` reads the repaired ones.
    """
    output = output or work_folder(spark, "repaired-curves")
    repaired = repaired_curves(spark, folder)
    repaired.write.mode("overwrite").parquet(f"{output}/repairs")
    repaired = spark.read.schema(repaired.schema).parquet(f"{output}/repairs")
    ops.as_delivered(repaired).write.mode("overwrite").parquet(f"{output}/{TABLES['curves']}.parquet")
    return repaired.select(*REPAIRED_COLUMNS)


def load_shift_days_from(spark: SparkSession, folder: str) -> DataFrame:
    """The day of each meter's most lasting load change."""
    return ops.load_shift_days(repaired_curves(spark, folder))


def copied_curves_from(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of meters that delivered nearly the same curve on a day."""
    return ops.copied_curves(repaired_curves(spark, folder).checkpoint(eager=True))
