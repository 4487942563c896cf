"""Meter-curve operators: day and phase selection, scope joins, pairing and judging.

Curves are rows of ``phase_curves``: keys ``dt, id, phase_flag, mp_id, meter_id`` (plus
``data_date, coll_obj_id``) and readings ``I1..I96``. Repeated and re-sent curves are kept:
they multiply pairs, as the screening defines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import curves as cf

PHASE_A = "1"
PHASE_C = "3"
CURVE_KEYS = ("id", "dt", "phase_flag", "mp_id", "meter_id")


def eligible_points(points: DataFrame, meas_mode: str = "1") -> DataFrame:
    """Metering points of one measuring mode, repeats kept: ``mp_id, cons_id, meas_mode``."""
    return points.where(F.col("meas_mode") == F.lit(meas_mode)).select("mp_id", "cons_id", "meas_mode")


def eligible_phase_c(c: DataFrame, eligible: DataFrame) -> DataFrame:
    """Phase C curves on eligible points."""
    return c.join(eligible.select("mp_id"), "mp_id", "left_semi")


def matched_phase_a(a: DataFrame, c: DataFrame) -> DataFrame:
    """Phase A curves whose meter has a kept phase C curve on the same load day."""
    return a.join(c.select("dt", "meter_id"), ["dt", "meter_id"], "left_semi")


def latest_versions(a: DataFrame) -> DataFrame:
    """One curve per ``(dt, mp_id, meter_id)``: the one with the largest id.

    Rows sharing an id are copies. The window and the removal of copies both reuse one hash
    partitioning on ``(dt, meter_id)``, the key of the pairing join that follows, so the wide
    curves are shuffled once.
    """
    by_meter = a.repartition("dt", "meter_id")
    newest = F.max("id").over(Window.partitionBy("dt", "meter_id", "mp_id"))
    return (
        by_meter.withColumn("_newest", newest)
        .where(F.col("id") == F.col("_newest"))
        .drop("_newest")
        .dropDuplicates(["dt", "meter_id", "id"])
    )


def latest_curve_groups(curves: DataFrame) -> DataFrame:
    """``dt, phase_flag, mp_id, meter_id, id, n_rows``: the newest id of every curve group."""
    return curves.groupBy("dt", "phase_flag", "mp_id", "meter_id").agg(
        F.max("id").alias("id"), F.count(F.lit(1)).alias("n_rows")
    )


def pack_curves(curves: DataFrame) -> DataFrame:
    """Curve keys with ``readings`` (96 doubles in slot order), ``n_null`` and ``complete``."""
    packed = curves.select(*CURVE_KEYS, cf.pack_readings().alias("readings"))
    return packed.select(
        *CURVE_KEYS,
        "readings",
        cf.null_count("readings").cast("int").alias("n_null"),
        cf.complete_series("readings").alias("complete"),
    )


def pair_phases(a: DataFrame, c: DataFrame) -> DataFrame:
    """Each C curve with every A curve of its meter and load day; without one, A fields are null.

    Both output keys come from the A curve. ``c_mp_id`` keeps the C curve's own point. Pairing
    is keyed on ``(dt, meter_id)``, so one plan screens any number of days, each day alone.
    """
    cs = c.select(
        F.col("dt").alias("c_dt"),
        F.col("meter_id").alias("c_meter_id"),
        F.col("mp_id").alias("c_mp_id"),
        F.col("id").alias("c_id"),
        cf.pack_readings().alias("c"),
    )
    as_ = a.select(
        F.col("dt").alias("a_dt"),
        F.col("meter_id").alias("a_meter_id"),
        F.col("mp_id").alias("a_mp_id"),
        F.col("id").alias("a_id"),
        F.col("coll_obj_id").alias("a_coll_obj_id"),
        cf.pack_readings().alias("a"),
    )
    on = (cs["c_dt"] == as_["a_dt"]) & (cs["c_meter_id"] == as_["a_meter_id"])
    return cs.join(as_, on, "left").select(
        F.col("c_dt").alias("dt"),
        F.col("a_meter_id").alias("meter_id"),
        F.col("a_mp_id").alias("mp_id"),
        "c_mp_id",
        "a_id",
        "c_id",
        "a",
        "c",
        "a_coll_obj_id",
    )


PAIR_COLUMNS = ("meter_id", "mp_id", "c_mp_id", "a_id", "c_id", "a", "c")
VERDICT_COLUMNS = (
    "meter_id", "mp_id", "a_id", "c_id", "valid", "flagged", "n_active", "n_exceed",
    "ac_max", "ac_min", "a_mean", "c_mean", "judge",
)


def judge_pairs(pairs: DataFrame, t: float = 0.5, u: float = 0.3, keep: tuple[str, ...] = ()) -> DataFrame:
    """Judge every pair; returns ``dt``, the verdict columns and any ``keep`` columns of the pairs.

    The rule is evaluated in stacked projections (validity, sums and extremes; means; floor;
    slot counts). Each expensive value is computed once and referenced by name afterwards.
    """
    t_lit, u_lit = F.lit(float(t)), F.lit(float(u))
    ac_max, ac_min = cf.pair_extremes("a", "c")
    first = pairs.select(
        "dt", "meter_id", "mp_id", "a_id", "c_id", "a", "c", *keep,
        (cf.complete_series("a") & cf.complete_series("c")).alias("valid"),
        cf.series_sum("a").alias("_a_sum"),
        cf.series_sum("c").alias("_c_sum"),
        ac_max.alias("_ac_max"),
        ac_min.alias("_ac_min"),
    )
    valid = F.col("valid")
    second = first.select(
        "dt", "meter_id", "mp_id", "a_id", "c_id", "a", "c", *keep, "valid",
        F.when(valid, F.col("_ac_max")).alias("ac_max"),
        F.when(valid, F.col("_ac_min")).alias("ac_min"),
        F.when(valid, F.col("_a_sum") / F.lit(float(cf.SLOTS))).alias("a_mean"),
        F.when(valid, F.col("_c_sum") / F.lit(float(cf.SLOTS))).alias("c_mean"),
    )
    with_floor = second.withColumn("_floor", F.least(F.col("a_mean"), F.col("c_mean")))
    floor = F.col("_floor")
    third = with_floor.select(
        "dt", "meter_id", "mp_id", "a_id", "c_id", *keep, "valid", "ac_max", "ac_min", "a_mean", "c_mean",
        F.when(valid, cf.active_count("a", "c", floor)).cast("int").alias("n_active"),
        F.when(valid, cf.exceed_count("a", "c", floor, t_lit)).cast("int").alias("n_exceed"),
    )
    flagged = valid & (F.col("n_exceed") >= F.col("n_active") * u_lit)
    fourth = third.withColumn("flagged", F.coalesce(flagged, F.lit(False)))
    numbers = [F.col("ac_max"), F.col("ac_min"), F.col("a_mean"), F.col("c_mean")]
    return fourth.select(
        "dt", *VERDICT_COLUMNS[:-1], *keep, cf.judge_text(F.col("flagged"), numbers, valid).alias("judge")
    )


def evidence(judge: str = "judge") -> Column:
    """The evidence part of a verdict text, after '#'."""
    return F.substring_index(F.col(judge), "#", -1)


def pair_profile(pairs: DataFrame, thresholds: tuple[float, ...]) -> DataFrame:
    """Per pair: ``dt, valid, n_active`` and ``n_exceed_<i>`` for each gap threshold ``i``.

    The same staged rule as ``judge_pairs``; several thresholds share one floor computation.
    """
    first = pairs.select(
        "dt", "a", "c",
        (cf.complete_series("a") & cf.complete_series("c")).alias("valid"),
        cf.series_sum("a").alias("_a_sum"),
        cf.series_sum("c").alias("_c_sum"),
    )
    valid = F.col("valid")
    second = first.select(
        "dt", "a", "c", "valid",
        F.when(valid, F.least(F.col("_a_sum") / F.lit(float(cf.SLOTS)), F.col("_c_sum") / F.lit(float(cf.SLOTS)))).alias("_floor"),
    )
    floor = F.col("_floor")
    return second.select(
        "dt", "valid",
        F.when(valid, cf.active_count("a", "c", floor)).cast("int").alias("n_active"),
        *[
            F.when(valid, cf.exceed_count("a", "c", floor, F.lit(float(t)))).cast("int").alias(f"n_exceed_{i}")
            for i, t in enumerate(thresholds)
        ],
    )


def slot_profile(pairs: DataFrame, t: float) -> DataFrame:
    """``slot, n_active, n_exceed`` over the valid pairs, for the slots that occur.

    Each pair contributes a 96-entry array of per-slot flags that is exploded and counted
    map-side, so only 96 partial rows per task reach the shuffle.
    """
    first = pairs.select(
        "a", "c",
        (cf.complete_series("a") & cf.complete_series("c")).alias("valid"),
        cf.series_sum("a").alias("_a_sum"),
        cf.series_sum("c").alias("_c_sum"),
    ).where("valid")
    second = first.select(
        "a", "c", F.least(F.col("_a_sum") / F.lit(float(cf.SLOTS)), F.col("_c_sum") / F.lit(float(cf.SLOTS))).alias("_floor")
    )
    flags = second.select(F.posexplode(cf.slot_flags("a", "c", F.col("_floor"), F.lit(float(t)))).alias("i", "f"))
    return flags.groupBy((F.col("i") + 1).cast("int").alias("slot")).agg(
        F.count_if(F.col("f.active")).alias("n_active"), F.count_if(F.col("f.exceeds")).alias("n_exceed")
    )


def curve_quality(curves: DataFrame) -> DataFrame:
    """Per ``(dt, phase_flag)``: curves, complete, with a null, non-finite, superseded and late.

    Two aggregation levels: per curve group (dt, phase, point, meter) first, where all but one
    row of the largest id are superseded, then per day and phase.
    """
    packed = curves.select(
        "dt", "phase_flag", "mp_id", "meter_id", "id", "data_date", cf.pack_readings().alias("r")
    ).select(
        "dt", "phase_flag", "mp_id", "meter_id",
        cf.complete_series("r").alias("complete"),
        (cf.null_count("r") > 0).alias("with_null"),
        cf.nonfinite_present("r").alias("nonfinite"),
        (F.col("data_date") < F.to_date(F.col("dt"), "yyyyMMdd")).alias("late"),
    )
    groups = packed.groupBy("dt", "phase_flag", "mp_id", "meter_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("complete").alias("n_complete"),
        F.count_if("with_null").alias("n_with_null"),
        F.count_if("nonfinite").alias("n_nonfinite"),
        F.count_if("late").alias("n_late"),
    )
    return groups.groupBy("dt", "phase_flag").agg(
        F.sum("n").cast("bigint").alias("n_curves"),
        F.sum("n_complete").cast("bigint").alias("n_complete"),
        F.sum("n_with_null").cast("bigint").alias("n_with_null"),
        F.sum("n_nonfinite").cast("bigint").alias("n_nonfinite"),
        F.sum(F.col("n") - 1).cast("bigint").alias("n_superseded"),
        F.sum("n_late").cast("bigint").alias("n_late"),
    )
