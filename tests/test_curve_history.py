"""Repaired curves, load shifts and copied curves on readings made up for the tests."""

from __future__ import annotations

import datetime
import itertools

import numpy as np

from quarry.functions.curves import slot_names
from quarry.operators import curve_history as ops
from quarry.plans import curve_history, publishing

DAY = datetime.date(2024, 3, 4)
COLUMNS = "dt string, id bigint, data_date date, phase_flag string, data_whole_flag string, data_point_flag string, mp_id string, meter_id string, coll_obj_id string"


def curves(spark, rows):
    """``(id, day, meter, readings)`` rows as delivered phase A curves."""
    schema = COLUMNS + "".join(f", {name} double" for name in slot_names())
    flat = [("20240304", i, day, "1", "1", "1", f"P{m}", m, "T", *map(lambda x: None if x is None else float(x), r)) for i, day, m, r in rows]
    return spark.createDataFrame(flat, schema)


def test_repair_takes_the_newest_reading_and_fills_short_gaps(spark):
    old, new = [1.0] * 96, [2.0 * i for i in range(96)]
    new[0] = None  # only the old delivery has it
    new[10:14] = [None, float("nan"), None, float("inf")]
    old[10:15] = [None] * 5
    new[20:25] = old[20:25] = [None] * 5  # too long a gap
    new[95] = old[95] = None  # nothing behind it
    row = ops.repair_curves(curves(spark, [(7, DAY, "m", new), (3, DAY, "m", old), (7, DAY, "m", new)])).first()
    assert (row.id, row.n_older, row.n_filled, row.n_missing) == (7, 1, 4, 6)
    assert row.readings[0] == 1.0 and np.allclose(row.readings[10:14], [20, 22, 24, 26])
    assert row.readings[20:25] == [None] * 5 and row.readings[95] is None and row.readings[94] == 188.0


def test_repaired_curves_can_be_screened(spark, sf001, scratch):
    curve_history.curve_repair_job_from(spark, sf001, output=scratch)
    for name in ("metering_points", "meter_assets", "consumer_accounts"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    given = spark.read.parquet(f"{sf001}/phase_curves.parquet")
    assert set(spark.read.parquet(f"{scratch}/phase_curves.parquet").dtypes) == set(given.dtypes)
    assert publishing.findings_from(spark, scratch).count() > 0


def test_the_load_shift_is_the_first_of_the_best_cuts(spark):
    loads = {"drop": [9, 9, 9, 3, 3], "tie": [1, 1, 5, 5, 1, 1], "flat": [4, 4, 4, 4, 4], "short": [1, 9, 9]}
    rows = [
        (1, DAY + datetime.timedelta(days=2 * i), meter, [load] * 96)
        for meter, days in loads.items() for i, load in enumerate(days)
    ]
    found = {r.meter_id: r for r in ops.load_shift_days(ops.repair_curves(curves(spark, rows))).collect()}
    assert set(found) == {"drop", "tie"}
    assert found["drop"].shift_date == DAY + datetime.timedelta(days=6) and found["drop"].explained > 1 - 1e-12
    assert (found["drop"].load_before, found["drop"].load_after, found["drop"].n_days) == (9.0, 3.0, 5)
    assert found["tie"].shift_date == DAY + datetime.timedelta(days=4)


def test_copied_curves_match_a_comparison_of_all_pairs(spark):
    random = np.random.default_rng(3)
    shapes = random.normal(0, 1, (12, 96)).cumsum(axis=1) * np.geomspace(0.01, 300, 12)[:, None]
    given = {}
    for i in range(240):
        shape = shapes[i % 12]
        swing = np.linalg.norm(shape - shape.mean())
        noise = random.normal(0, 1, 96)
        given[f"m{i}"] = shape + noise / np.linalg.norm(noise) * swing * random.choice([0, 0.02, 0.035, 0.048, 0.08])
    given["idle"] = given["idle2"] = np.full(96, 7.1)
    found = ops.copied_curves(ops.repair_curves(curves(spark, [(1, DAY, m, r) for m, r in given.items()])))
    got = {(r.meter_id, r.other_meter_id): r.distance for r in found.collect()}
    want = {}
    for (m, x), (n, y) in itertools.combinations(sorted(given.items()), 2):
        swing = max(np.linalg.norm(x - x.mean()), np.linalg.norm(y - y.mean()))
        if not m.startswith("idle") and not n.startswith("idle") and np.linalg.norm(x - y) <= 0.05 * swing:
            want[m, n] = np.linalg.norm(x - y) / swing
    assert got.keys() == want.keys() and len(want) > 300
    assert all(abs(got[pair] - want[pair]) < 1e-9 for pair in want)


def test_curves_of_one_cell_are_compared_by_their_sums_first(spark):
    random = np.random.default_rng(3)
    given = ops.repair_curves(curves(spark, [(1, DAY, f"m{i}", random.normal(0, 1, 96)) for i in range(4)]))
    plan = ops.copied_curves(given)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert joins and not any("lambda" in line for line in joins)
