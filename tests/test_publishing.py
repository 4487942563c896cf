"""Publishing screening runs, replacing stored tables, and streams over tables of several files."""

import pytest
from pyspark.sql import functions as F

from quarry.plans import meter_reports, publishing, screening_followup
from quarry.plans.screening import MeterTables, Screening, latest_load_day, nightly_run
from quarry.sources.graph_io import read_rank_state
from quarry.sources.tables import refine_table
from quarry.streaming.corpus import streaming_word_count_from
from quarry.streaming.screening import streaming_meter_screening_from


def test_a_day_replaces_its_tables_and_records_failed_exports(spark, sf001, scratch):
    first = publishing.published_day_from(spark, sf001, output=scratch)
    found = first.findings.count()
    assert found > 0 and first.run_record.first().abnormal_cons_cnt == found
    assert first.run_record.first().run_result == "01" and first.stage_counts.count() == 6
    # A day without curves: the findings are replaced by none, the record still exists.
    sent = []
    refuse = lambda rows, kind: sent.append(kind) or kind != "findings"
    again = publishing.published_day_from(spark, sf001, day="19990101", record_no="R1", output=scratch, export=refuse)
    record = again.run_record.first()
    assert spark.read.parquet(f"{scratch}/findings").count() == 0 == record.abnormal_cons_cnt
    assert (record.record_no, record.run_result, sent) == ("R1", "02", ["findings", "run_record"])
    with pytest.raises(RuntimeError):
        publishing.published_day_from(spark, sf001, output=scratch, export=lambda rows, kind: False)


def test_backfill_records_every_day_and_works_on_late_curves(spark, sf001, scratch):
    late = spark.read.parquet(f"{sf001}/phase_curves.parquet").where("to_date(dt, 'yyyyMMdd') <> data_date")
    late.write.parquet(f"{scratch}/tables/phase_curves.parquet")
    for name in ("metering_points", "meter_assets", "consumer_accounts"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{scratch}/tables/{name}.parquet")
    meter_reports.backfill_from(spark, f"{scratch}/tables", output=f"{scratch}/out")
    days = {r.dt for r in late.select("dt").distinct().collect()}
    assert {r.dt for r in spark.read.parquet(f"{scratch}/out/run_record").collect()} == days != set()


def test_a_backfilled_day_can_be_run_again_and_exported(spark, sf001, scratch):
    sent = []

    def export(rows, kind):  # stands for a database that refuses the findings of one day
        days = {r.dt for r in rows.select("dt").distinct().collect()}
        sent.append((kind, *days))
        return not (kind == "findings" and days == {refused})

    whole = meter_reports.backfill_from(spark, sf001, output=scratch)
    counts = {r.dt: r["count"] for r in whole.groupBy("dt").count().collect()}
    refused, other = sorted(counts)[:2]
    again = meter_reports.backfill_from(spark, sf001, days=[refused, other], output=scratch, export=export)
    assert {r.dt: r["count"] for r in again.groupBy("dt").count().collect()} == {d: counts[d] for d in (refused, other)}
    assert sorted(sent) == sorted((k, d) for k in ("findings", "run_record") for d in (refused, other))
    assert spark.read.parquet(f"{scratch}/findings").count() == sum(counts.values())  # the other days stay
    records = {r.dt: r for r in spark.read.parquet(f"{scratch}/run_record").collect()}
    assert {d: r.abnormal_cons_cnt for d, r in records.items() if d in counts} == counts
    assert [d for d, r in records.items() if r.run_result == "02"] == [refused]


def test_screening_reads_catalog_tables(spark, sf001):
    names = {"curves": "curves_of_day", "points": "points_of_day", "meters": "meters_of_day", "consumers": "consumers_of_day"}
    given = MeterTables.from_folder(spark, sf001)
    day = latest_load_day(given.curves)
    for kind, name in names.items():
        getattr(given, kind).write.saveAsTable(name)
    tables = MeterTables.from_catalog(spark, "default", names)
    found = publishing.backfill_findings(Screening(tables, days=[day]), nightly_run(day).clock)
    assert found.count() == publishing.findings_from(spark, sf001).count() > 0
    for name in names.values():
        spark.sql(f"DROP TABLE {name}")


def test_extracting_a_day_again_replaces_only_that_day(spark, sf001, scratch):
    whole = {r.dt: r.n for r in screening_followup.register_extract_from(spark, sf001, output=scratch).groupBy("dt").agg(F.sum("n_rows").alias("n")).collect()}
    day, other = sorted(whole)[:2]
    tables = screening_followup.MeterTables.from_folder(spark, sf001)
    nothing = screening_followup.Screening(tables, days=[day], meas_mode="none")  # no point is screened, so nothing is flagged
    extracts = screening_followup.write_register_extracts(nothing, scratch)
    assert set(extracts["meter_assets"].columns) == {"dt", *tables.meters.columns}
    left = {r.dt for r in extracts["metering_points"].select("dt").distinct().collect()}
    assert day not in left and other in left
    again = screening_followup.register_extract_from(spark, sf001, days=[day], output=scratch)
    assert again.agg(F.sum("n_rows")).first()[0] == sum(whole.values())


def test_late_curves_bring_the_findings_of_their_day(spark, sf001, scratch):
    tables = screening_followup.MeterTables.from_folder(spark, sf001)
    day = screening_followup.late_curve_impact_from(spark, sf001).where("findings > 0").agg(F.min("dt")).first()[0]
    # Made up for the test: the day's phase A curves all arrive years later.
    is_late = (F.col("dt") == day) & (F.col("phase_flag") == "1") & (F.col("data_date") == F.to_date(F.lit(day), "yyyyMMdd"))
    curves = tables.curves.withColumn("dt", F.when(is_late, "20990101").otherwise(F.col("dt")))
    curves.write.parquet(f"{scratch}/phase_curves.parquet")
    for name in ("metering_points", "meter_assets", "consumer_accounts"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    impact = screening_followup.late_curve_impact_from(spark, scratch, output=f"{scratch}/changes")
    row = impact.where(F.col("dt") == day).first()
    assert row.gained > 0 and row.late_curves > 0
    gained = spark.read.parquet(f"{scratch}/changes").where((F.col("dt") == day) & ~F.col("before"))
    assert gained.count() == row.gained


def test_rerunning_a_day_without_findings_empties_only_that_day(spark):
    rows = spark.createDataFrame([("a", "20240304"), ("b", "20240305")], "finding string, dt string")
    publishing.write_by_day(rows, "findings_by_day", ["20240304", "20240305"])
    publishing.write_by_day(rows.limit(0), "findings_by_day", ["20240304"])
    assert [r.finding for r in spark.table("findings_by_day").collect()] == ["b"]
    spark.sql("DROP TABLE findings_by_day")


def test_refining_keeps_the_columns_in_place(spark):
    rows = spark.createDataFrame([("id1", "P1", "v1"), ("id2", "P2", "v2")], "id string, point string, value string")
    rows.write.saveAsTable("refined")
    refine_table(spark, "refined", rows.where("point = 'P1'").select("point"), "point", "refined_staging")
    assert [tuple(r) for r in spark.table("refined").collect()] == [("id1", "P1", "v1")]
    spark.sql("DROP TABLE refined")
    spark.sql("DROP TABLE refined_staging")


def test_a_rank_with_a_line_end_is_unreadable(spark):
    lines = spark.createDataFrame([(1, "a\t0.5\r"), (1, "b\t0.5\tc")], "round_no int, line string")
    state, rejected = read_rank_state(lines)
    assert [r.page for r in state.collect()] == ["b"] and rejected.first().n_unreadable == 1


def test_streams_read_tables_of_several_files(spark, sf001, scratch):
    for name in ("doc_files", "phase_curves", "metering_points"):
        arrived = F.expr("phase_flag = '1'") if name == "phase_curves" else F.lit(True)
        table = spark.read.parquet(f"{sf001}/{name}.parquet").where(arrived)
        table.repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    assert streaming_word_count_from(spark, scratch).count() == streaming_word_count_from(spark, sf001).count() > 0
    # Only phase A has arrived: no pairs yet.
    assert streaming_meter_screening_from(spark, scratch).count() == 0
