"""The imbalance rule on hand-worked pairs, and the screening joins on a one-meter world."""

from __future__ import annotations

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.curves import slot_names
from quarry.operators import curves as ops
from quarry.plans import publishing
from quarry.plans.screening import MeterTables, Screening, ScreeningRun

N = None
# (case, phase A readings, phase C readings, n_active, n_exceed, verdict text), t = 0.5, u = 0.3
VERDICT_CASES = [
    ("balanced", [5.0] * 96, [5.0] * 96, 96, 0, "0#5.0,5.0,5.0,5.0"),
    ("wide gap", [10.0] * 96, [2.0] * 96, 96, 96, "1#10.0,2.0,10.0,2.0"),
    ("gap equals t", [4.0] * 96, [2.0] * 96, 96, 96, "1#4.0,2.0,4.0,2.0"),
    ("just over u", [8.0] * 29 + [2.0] * 67, [2.0] * 96, 96, 29, "1#8.0,2.0,3.8125,2.0"),
    ("just under u", [8.0] * 28 + [2.0] * 68, [2.0] * 96, 96, 28, "0#8.0,2.0,3.75,2.0"),
    ("one dead phase", [5.0] * 96, [0.0] * 96, 96, 96, "1#5.0,0.0,5.0,0.0"),
    ("both zero", [0.0] * 96, [0.0] * 96, 96, 0, "0#0.0,0.0,0.0,0.0"),
    ("zero against negative", [0.0] * 96, [-1.0] * 96, 96, 96, "1#0.0,-1.0,0.0,-1.0"),
    ("both negative", [-1.0] * 96, [-4.0] * 96, 96, 0, "0#-1.0,-4.0,-1.0,-4.0"),
    ("no active slot", [4.0] * 48 + [0.0] * 48, [0.0] * 48 + [4.0] * 48, 0, 0, "1#4.0,0.0,2.0,2.0"),
    ("rounded mean", [0.3] * 96, [0.3] * 96, 0, 0, "1#0.3,0.3,0.3000000000000005,0.3000000000000005"),
    ("null reading", [10.0] * 95 + [N], [2.0] * 96, N, N, "0#"),
    ("no A curve", N, [2.0] * 96, N, N, "0#"),
    ("NaN reading", [float("nan")] + [3.0] * 95, [2.0] * 96, N, N, "0#"),
    ("infinite reading", [3.0] * 96, [float("inf")] + [2.0] * 95, N, N, "0#"),
]

PAIR_SCHEMA = T.StructType(
    [
        T.StructField("dt", T.StringType()),
        T.StructField("meter_id", T.StringType()),
        T.StructField("mp_id", T.StringType()),
        T.StructField("a_id", T.LongType()),
        T.StructField("c_id", T.LongType()),
        T.StructField("a", T.ArrayType(T.DoubleType())),
        T.StructField("c", T.ArrayType(T.DoubleType())),
    ]
)


@pytest.fixture(scope="module")
def verdicts(spark):
    rows = [
        ("20240101", None if a is None else case, None if a is None else "P", None if a is None else i, i, a, c)
        for i, (case, a, c, *_rest) in enumerate(VERDICT_CASES)
    ]
    pairs = spark.createDataFrame(rows, PAIR_SCHEMA)
    got = ops.judge_pairs(pairs).collect()
    return {r.c_id: r for r in got}


@pytest.mark.parametrize("i", range(len(VERDICT_CASES)), ids=[c[0] for c in VERDICT_CASES])
def test_verdict_cases(verdicts, i):
    _case, _a, _c, n_active, n_exceed, judge = VERDICT_CASES[i]
    v = verdicts[i]
    assert (v.n_active, v.n_exceed, v.judge) == (n_active, n_exceed, judge)
    assert v.flagged == judge.startswith("1#")
    assert v.valid == (n_active is not None)


def test_swapping_phases_keeps_the_flag(spark, verdicts):
    rows = [("20240101", "m", "p", i, i, c, a) for i, (_n, a, c, *_r) in enumerate(VERDICT_CASES) if a is not None]
    swapped = {r.c_id: r.flagged for r in ops.judge_pairs(spark.createDataFrame(rows, PAIR_SCHEMA)).collect()}
    assert all(swapped[i] == verdicts[i].flagged for i in swapped)


def test_raising_thresholds_never_adds_a_flag(spark):
    rows = [("d", "m", "p", i, i, a, c) for i, (_n, a, c, *_r) in enumerate(VERDICT_CASES)]
    pairs = spark.createDataFrame(rows, PAIR_SCHEMA)
    flagged = {}
    for t, u in [(0.3, 0.1), (0.5, 0.3), (0.7, 0.3), (0.5, 0.5)]:
        flagged[(t, u)] = {r.c_id for r in ops.judge_pairs(pairs, t, u).where("flagged").collect()}
    assert flagged[(0.5, 0.3)] <= flagged[(0.3, 0.1)]
    assert flagged[(0.7, 0.3)] <= flagged[(0.5, 0.3)]
    assert flagged[(0.5, 0.5)] <= flagged[(0.5, 0.3)]


def test_judge_plan_has_no_python_udf(spark):
    pairs = spark.createDataFrame([("d", "m", "p", 1, 1, [1.0] * 96, [2.0] * 96)], PAIR_SCHEMA)
    plan = ops.judge_pairs(pairs)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


# ---------------------------------------------------------------------------- screening joins

CURVE_SCHEMA = T.StructType(
    [
        T.StructField("dt", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("data_date", T.DateType()),
        T.StructField("phase_flag", T.StringType()),
        T.StructField("mp_id", T.StringType()),
        T.StructField("meter_id", T.StringType()),
        T.StructField("coll_obj_id", T.StringType()),
    ]
    + [T.StructField(n, T.DoubleType()) for n in slot_names()]
)
CLOCK = datetime(2024, 1, 2, 3, 4, 5, tzinfo=UTC)


def world(spark, curves=None, points=None, meters=None, consumers=None):
    """One wide-gap meter M1 on point P1 of consumer C1 (made-up codes for the test)."""
    if curves is None:
        curves = [("20240101", 11, "1", "P1", "M1", 10.0), ("20240101", 13, "3", "P1", "M1", 2.0)]
    rows = [(dt, i, date(2024, 1, 1), ph, mp, m, "T1", *([v] * 96)) for dt, i, ph, mp, m, v in curves]
    return MeterTables(
        curves=spark.createDataFrame(rows, CURVE_SCHEMA),
        points=spark.createDataFrame(points if points is not None else [("P1", "C1", "1")], "mp_id string, cons_id string, meas_mode string"),
        meters=spark.createDataFrame(meters if meters is not None else [("M1", "B1")], "meter_id string, bar_code string"),
        consumers=spark.createDataFrame(
            consumers if consumers is not None else [("C1", "O1", "N1", "01")],
            "cons_id string, org_no string, cons_no string, cons_sort_code string",
        ),
    )


def screen(tables, day="20240101", latest_only=False):
    run = ScreeningRun(day=day, clock=CLOCK)
    s = Screening(tables, days=[day], latest_only=latest_only)
    return s, s.findings(run).collect(), s.materialized_verdicts().where("flagged").count()


def test_one_finding_with_all_codes(spark):
    _s, found, _f = screen(world(spark))
    assert len(found) == 1
    f = found[0]
    assert (f.run_list_no, f.record_no, f.org_no, f.bar_code, f.cons_no) == (
        "022024010203040500", "0220240102030405", "O1", "B1", "N1",
    )
    assert (f.prob_desc, f.type_code, f.mdl_id, f.mdl_source) == ("10.0,2.0,10.0,2.0", "01", "djqdmx_gggjbf", "01")
    assert f.analysis_time == datetime(2024, 1, 2, 3, 4, 5)


def test_missing_bar_code_keeps_the_finding(spark):
    _s, found, _f = screen(world(spark, meters=[]))
    assert [f.bar_code for f in found] == [None]


@pytest.mark.parametrize("consumers", [[], [("C1", "O1", "N1", "02")]])
def test_consumer_missing_or_other_class_gives_no_finding(spark, consumers):
    _s, found, flagged = screen(world(spark, consumers=consumers))
    assert (len(found), flagged) == (0, 1)


def test_c_curve_on_other_mode_gives_no_pair(spark):
    s, found, _f = screen(world(spark, points=[("P1", "C1", "2")]))
    assert s.pairs().count() == 0 and found == []


def test_only_a_curve_on_other_mode_is_flagged_but_not_found(spark):
    curves = [("20240101", 11, "1", "PA", "M1", 10.0), ("20240101", 13, "3", "P1", "M1", 2.0)]
    points = [("P1", "C1", "1"), ("PA", "C1", "2")]
    _s, found, flagged = screen(world(spark, curves=curves, points=points))
    assert (len(found), flagged) == (0, 1)


def test_c_curve_without_a_curve_pairs_with_null_keys(spark):
    s, found, _f = screen(world(spark, curves=[("20240101", 13, "3", "P1", "M1", 2.0)]))
    pairs = s.pairs().collect()
    assert [(p.meter_id, p.mp_id, p.c_id) for p in pairs] == [(None, None, 13)] and found == []


def test_resent_a_curve_doubles_findings_unless_latest_only(spark):
    curves = [
        ("20240101", 11, "1", "P1", "M1", 10.0),
        ("20240101", 12, "1", "P1", "M1", 10.0),
        ("20240101", 12, "1", "P1", "M1", 10.0),
        ("20240101", 13, "3", "P1", "M1", 2.0),
    ]
    _s, found, _f = screen(world(spark, curves=curves))
    assert len(found) == 3
    _s, latest, _f = screen(world(spark, curves=curves), latest_only=True)
    assert len(latest) == 1


def test_other_day_gives_no_findings_and_a_zero_run_record(spark):
    s, found, _f = screen(world(spark), day="20240105")
    record = publishing.run_record(s.findings(ScreeningRun("20240105", CLOCK)), ScreeningRun("20240105", CLOCK), False).collect()
    assert found == [] and [r.abnormal_cons_cnt for r in record] == [0]
    r = record[0]
    assert (r.data_stat_time, r.data_end_time) == (datetime(2024, 1, 5, 0, 0, 0), datetime(2024, 1, 5, 23, 59, 59))
    assert (r.run_result, r.run_desc, r.record_no) == ("01", "", "0220240102030405")


def test_stage_counts_of_the_one_meter_world(spark):
    s, _found, _f = screen(world(spark))
    counts = {r.stage: r.n for r in s.stage_counts().collect()}
    assert counts == {"curves_in_scope": 2, "phase_a": 1, "phase_c": 1, "pairs": 1, "flagged": 1}


def test_pack_curves_counts_nulls_and_completeness(spark):
    tables = world(spark)
    packed = ops.pack_curves(tables.curves.withColumn("I5", F.lit(None).cast("double"))).collect()
    assert {(r.n_null, r.complete) for r in packed} == {(1, False)}


def test_flagged_run_counts_consecutive_calendar_days(spark):
    from quarry.plans.meter_reports import with_flagged_run

    rows = [
        # a streak of two, an unflagged day, then a new streak; rows arrive out of order
        ("p1", "20240103", 0),
        ("p1", "20240101", 2),
        ("p1", "20240102", 1),
        ("p1", "20240104", 1),
        # a missing calendar day breaks the streak even though both days are flagged
        ("p2", "20240101", 1),
        ("p2", "20240103", 1),
        ("p2", "20240104", 3),
        # a streak across a month end
        ("p3", "20240131", 1),
        ("p3", "20240201", 1),
        # a point never flagged
        ("p4", "20240101", 0),
    ]
    daily = spark.createDataFrame(rows, "mp_id string, dt string, n_flagged long")
    got = {(r.mp_id, r.dt): r.flagged_run for r in with_flagged_run(daily).collect()}
    assert got == {
        ("p1", "20240101"): 1,
        ("p1", "20240102"): 2,
        ("p1", "20240103"): 0,
        ("p1", "20240104"): 1,
        ("p2", "20240101"): 1,
        ("p2", "20240103"): 1,
        ("p2", "20240104"): 2,
        ("p3", "20240131"): 1,
        ("p3", "20240201"): 2,
        ("p4", "20240101"): 0,
    }
