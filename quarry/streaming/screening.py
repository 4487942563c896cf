"""Imbalance verdicts kept current while curves stream in, day by day.

A curve belongs to the load day in its ``dt`` whenever it arrives. Each micro-batch appends its
curves to a store (one ``epoch=<n>`` folder per batch, replaced on replay, partitioned by
``dt`` inside) and then re-screens only the load days that batch touched, from everything
stored for them, replacing those days' verdict partitions. The re-screen reads only the
``dt`` folders of those days, so a batch costs what its days hold, not the whole history. Late and re-sent curves therefore revise their own day, and after the whole
stream every day's verdicts equal the batch screening of that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import curves as ops
from quarry.plans.screening import DEFAULT_T, DEFAULT_U, TABLES, MeterTables, Screening
from quarry.session import work_folder
from quarry.sources.tables import read_table
from quarry.streaming.corpus import file_stream, table_files

STREAM_VERDICT_COLUMNS = ("dt", *ops.VERDICT_COLUMNS)


def _rescreen_days(points: DataFrame, store: str, verdicts_out: str, t: float, u: float):
    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").partitionBy("dt").parquet(f"{store}/epoch={epoch_id}")
        # the days of one micro-batch: a handful of values, collected to name the partitions
        days = [r["dt"] for r in batch.select("dt").distinct().collect() if r["dt"] is not None]
        if not days:
            return
        # the stored schema is given, so dt stays a string and the day filter prunes folders
        stored = T.StructType([*batch.schema.fields, T.StructField("epoch", T.LongType())])
        curves = spark.read.schema(stored).parquet(store).drop("epoch")
        tables = MeterTables(curves=curves, points=points, meters=None, consumers=None)
        verdicts = Screening(tables, days=days, t=t, u=u).verdicts().select(*STREAM_VERDICT_COLUMNS)
        (
            verdicts.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("dt")
            .parquet(verdicts_out)
        )

    return per_batch


def stream_verdicts(
    spark: SparkSession,
    source: str,
    points: DataFrame,
    checkpoint: str,
    work: str,
    t: float = DEFAULT_T,
    u: float = DEFAULT_U,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every curve file available under ``source``; return the current verdicts."""
    store, verdicts_out = f"{work.rstrip('/')}/curves", f"{work.rstrip('/')}/verdicts"
    query = (
        file_stream(spark, source, pattern, max_files_per_trigger)
        .writeStream.foreachBatch(_rescreen_days(points, store, verdicts_out, t, u))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    # The schema is given: before any phase pair has arrived there is no file to take it from.
    curves = spark.createDataFrame([], file_stream(spark, source, pattern).schema)
    tables = MeterTables(curves=curves, points=points, meters=None, consumers=None)
    schema = Screening(tables, t=t, u=u).verdicts().select(*STREAM_VERDICT_COLUMNS).schema
    return spark.read.schema(schema).parquet(verdicts_out).select(*STREAM_VERDICT_COLUMNS)


def streaming_meter_screening_from(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the curve table of a table folder through the day-by-day verdicts."""
    work = work_folder(spark, "stream-screening")
    points = read_table(spark, folder, TABLES["points"])
    return stream_verdicts(
        spark, table_files(folder, TABLES["curves"]), points, f"{work}/checkpoint", f"{work}/state"
    )
