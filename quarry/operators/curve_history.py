"""Operators over a meter's curves of many days: repair, lasting load shifts and copied curves.

A repaired curve has ``data_date, phase_flag, mp_id, meter_id, id, readings`` and how its readings
came about; the operators that follow it take complete phase A curves.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import curves as cf
from quarry.operators.curves import PHASE_A

CURVE = ("data_date", "phase_flag", "mp_id", "meter_id")
# Columns of a delivered curve that describe the delivery; a repaired one has those of its latest.
DELIVERY = ("data_whole_flag", "data_point_flag", "coll_obj_id")
# Empty slots in a row that are filled on a line.
MAX_GAP = 4
# Differences below this share of the values compared are rounding.
ROUNDING = 1e-9


def _filled(readings: Column, i: Column, max_gap: int) -> Column:
    """The reading on the line across a short gap at slot ``i`` (from 0); null in a longer one."""
    def distance(step: int) -> Column:
        found = F.when(F.get(readings, i + step).isNotNull(), F.lit(1))
        for k in range(2, max_gap + 1):
            found = found.when(F.get(readings, i + step * k).isNotNull(), F.lit(k))
        return found

    back, ahead = distance(-1), distance(1)
    start, end = F.get(readings, i - back), F.get(readings, i + ahead)
    return F.when(back + ahead - 1 <= max_gap, start + (end - start) * back / (back + ahead))


def repair_curves(curves: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """One row per curve, made from all its deliveries, with ``n_older, n_filled, n_missing``.

    Each slot takes the finite reading of the largest id that has one. Runs of up to ``max_gap``
    empty slots between two readings are filled on a straight line; other empty slots stay null.
    Deliveries are merged slot by slot before the shuffle, so repeated rows cost no task more.
    """
    merged = []
    for name in cf.slot_names():
        source = F.when(cf.is_finite(F.col(name)), F.col("id"))
        merged += [F.max_by(name, source).alias(name), F.max(source).alias(f"{name}_id")]
    latest = [F.max_by(name, "id").alias(name) for name in DELIVERY]
    whole = curves.where("phase_flag is not null").groupBy(*CURVE).agg(F.max("id").alias("id"), *latest, *merged)
    sources = F.array(*(F.col(f"{name}_id") for name in cf.slot_names()))
    packed = whole.select(*CURVE, "id", *DELIVERY, cf.pack_readings().alias("known"), sources.alias("sources"))
    known = F.col("known")
    readings = F.transform(known, lambda x, i: F.coalesce(x, _filled(known, i, max_gap)))
    older = F.size(F.filter("sources", lambda source: source < F.col("id")))
    filled = packed.select(*CURVE, "id", *DELIVERY, readings.alias("readings"), older.alias("n_older"), cf.null_count(known).alias("n_empty"))
    n_missing = cf.null_count("readings")
    return filled.select(
        *CURVE, "id", "readings", "n_older", (F.col("n_empty") - n_missing).alias("n_filled"), n_missing.alias("n_missing"), *DELIVERY
    )


def as_delivered(repaired: DataFrame) -> DataFrame:
    """Repaired curves in the columns of delivered ones, loaded on the day they were measured."""
    slots = [F.get("readings", i).alias(name) for i, name in enumerate(cf.slot_names())]
    day = F.date_format("data_date", "yyyyMMdd").alias("dt")
    keys = ["id", "data_date", "phase_flag", "data_whole_flag", "data_point_flag", "mp_id", "meter_id", "coll_obj_id"]
    return repaired.select(day, *keys, *slots)


def complete_phase_a(repaired: DataFrame) -> DataFrame:
    """The repaired phase A curves without an empty slot."""
    return repaired.where((F.col("phase_flag") == PHASE_A) & (F.col("n_missing") == 0))


def load_shift_days(repaired: DataFrame, min_days: int = 4) -> DataFrame:
    """The day on which each meter's daily load changed most lastingly.

    The days of a meter are cut once into an earlier and a later part of at least half of
    ``min_days`` each, so that loads differ least from the mean of their part; of equal cuts the
    earliest counts. ``explained`` is the share of the squared differences that the cut removes.
    Meters with fewer days or an unchanging load have no row. A meter has one row per day, so its
    windows grow with the length of the history only.
    """
    keys = ["mp_id", "meter_id"]
    meter = Window.partitionBy(*keys)
    so_far = meter.orderBy("data_date").rowsBetween(Window.unboundedPreceding, -1)
    from_now = meter.orderBy("data_date").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    load = cf.series_sum("readings") / cf.SLOTS
    days = complete_phase_a(repaired).select(*keys, "data_date", load.alias("load"))
    # Differences from the meter's own mean keep the sums free of cancellation.
    days = days.withColumns({"n_days": F.count("*").over(meter), "mean": F.avg("load").over(meter)})
    days = days.withColumn("off", F.col("load") - F.col("mean"))
    days = days.withColumns({
        "n_before": F.count("*").over(so_far),
        "off_before": F.coalesce(F.sum("off").over(so_far), F.lit(0.0)),
        "spread": F.sum(F.col("off") ** 2).over(meter),
        "largest": F.max(F.abs("load")).over(meter),
        "load_before": F.avg("load").over(so_far),
        "load_after": F.avg("load").over(from_now),
    })
    n, k, off = F.col("n_days"), F.col("n_before"), F.col("off_before")
    changing = F.col("spread") > n * (ROUNDING * F.col("largest")) ** 2
    least = min_days // 2
    cuts = days.where((n >= min_days) & changing & k.between(least, n - least)).select(
        *keys,
        F.col("data_date").alias("shift_date"),
        "n_days",
        "load_before",
        "load_after",
        ((off ** 2 / k + off ** 2 / (n - k)) / F.col("spread")).alias("explained"),
    )
    best = F.max("explained").over(meter) - ROUNDING
    first = F.row_number().over(meter.orderBy("shift_date"))
    tied = cuts.withColumn("best", best).where(F.col("explained") >= F.col("best"))
    return tied.withColumn("first", first).where("first = 1").drop("best", "first")


def _swing() -> Column:
    """The square root of the summed squared differences between the readings and their mean.

    Differences are taken from the first reading: it is no farther from the mean than the swing, so
    hardly a digit is lost, and the mean is not worked out again for every reading.
    """
    first = F.get("readings", 0)
    off = F.aggregate("readings", F.lit(0.0), lambda total, x: total + (x - first))
    squares = F.aggregate("readings", F.lit(0.0), lambda total, x: total + (x - first) * (x - first))
    return F.sqrt(F.greatest(squares - off * off / cf.SLOTS, F.lit(0.0)))


def _part_sums(parts: int) -> list[Column]:
    """Sums over equal parts of the day, so scaled that two curves are no farther apart in them than in their readings."""
    size = cf.SLOTS // parts
    return [
        F.aggregate(F.slice("readings", i * size + 1, size), F.lit(0.0), lambda t, x: t + x) / math.sqrt(size)
        for i in range(parts)
    ]


def copied_curves(repaired: DataFrame, limit: float = 0.05, parts: int = 4, fine_parts: int = 16) -> DataFrame:
    """``data_date, meter_id, other_meter_id, distance``: meters with nearly the same curve on a day.

    The distance of two curves is that of their readings, divided by the larger swing (how far a
    curve's readings are from their mean). All pairs at most ``limit`` apart are found, and no curve
    is compared with all others: such curves have nearly the same swing and nearly the same sums
    over each of ``parts`` equal parts of the day. So curves of one range of swings are dealt into
    cells by these sums, and the one with the larger swing looks into every cell within reach. Of the
    curves it meets there, it is compared reading by reading only with those that are also within
    reach in their sums over ``fine_parts`` parts, which few others are.
    Curves with equal readings throughout are left out.
    """
    top = F.greatest(F.abs(F.array_max("readings")), F.abs(F.array_min("readings")))
    curves = complete_phase_a(repaired).select("data_date", "meter_id", "mp_id", "readings", _swing().alias("swing"), top.alias("top"))
    curves = curves.where(F.col("swing") > ROUNDING * F.col("top") * math.sqrt(cf.SLOTS))
    # Two curves in reach differ by at most ``limit`` in swing: their levels are equal or neighbours.
    step = -math.log1p(-limit) * (1 + ROUNDING)
    level = F.floor(F.ln("swing") / step)
    fine = [f"fine{i}" for i in range(fine_parts)]
    placed = curves.withColumns({"level": level, "sums": F.array(*_part_sums(parts)), **dict(zip(fine, _part_sums(fine_parts)))})

    def cell(value: Column, of_level: Column) -> Column:
        # Four reaches wide, so that a curve looks into 1.5 cells of a part on average.
        return F.floor(value / (4 * limit * F.exp((of_level + 1) * step)))

    home = placed.select(
        "data_date", F.explode(F.array("level", F.col("level") + 1)).alias("level"), "sums",
        *(F.col(c).alias(f"other_{c}") for c in ("meter_id", "swing", "readings", *fine)),
    )
    home = home.select("*", *(cell(F.col("sums")[i], F.col("level")).alias(f"cell{i}") for i in range(parts))).drop("sums")
    looking = placed.drop("mp_id", "top")
    reach = limit * F.col("swing") * (1 + ROUNDING)
    for i in range(parts):
        low, high = (cell(F.col("sums")[i] + d, F.col("level")) for d in (-reach, reach))
        looking = looking.withColumn(f"cell{i}", F.explode(F.sequence(low, high)))
    apart = F.aggregate(
        F.zip_with("readings", "other_readings", lambda x, y: (x - y) ** 2), F.lit(0.0), lambda total, x: total + x
    )
    met = looking.drop("sums").join(home, ["data_date", "level", *(f"cell{i}" for i in range(parts))])
    met = met.where((F.col("swing") >= F.col("other_swing")) & (F.col("meter_id") != F.col("other_meter_id")))
    apart_in_sums = sum(((F.col(c) - F.col(f"other_{c}")) * (F.col(c) - F.col(f"other_{c}")) for c in fine), F.lit(0.0))
    near = met.where(apart_in_sums <= reach * reach).select(
        "data_date",
        F.least("meter_id", "other_meter_id").alias("meter_id"),
        F.greatest("meter_id", "other_meter_id").alias("other_meter_id"),
        (F.sqrt(apart) / F.col("swing")).alias("distance"),
    )
    # The limit is applied after grouping, so that the join itself compares sums only.
    pairs = near.groupBy("data_date", "meter_id", "other_meter_id").agg(F.min("distance").alias("distance"))
    return pairs.where(F.col("distance") <= limit)
