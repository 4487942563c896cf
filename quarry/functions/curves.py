"""Column expressions over 96-slot daily current curves.

A curve row holds readings ``I1``..``I96`` (15-minute slots). The imbalance rule compares the
phase A series ``a`` with the phase C series ``c`` of one meter and day:

    load_floor = min(mean(a), mean(c))
    active     = slots i where a[i] >= load_floor and c[i] >= load_floor
    gap[i]     = |a[i] - c[i]| / max(a[i], c[i])            (IEEE doubles)
    flagged    = count(active slots with gap >= t) >= count(active) * u

Per-slot work uses Spark's array higher-order functions (``forall``, ``aggregate``,
``zip_with``, ``filter``): built-in JVM expressions whose size does not grow with the slot
count, with sums folded from slot 1 to slot 96 in that order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOTS = 96
INF = float("inf")


def slot_names() -> list[str]:
    """Reading columns in slot order: I1 .. I96."""
    return [f"I{i}" for i in range(1, SLOTS + 1)]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pack_readings(prefix: str = "") -> Column:
    """The 96 reading columns as one ordered ``array<double>``; nulls, NaN and infinities kept."""
    return F.array(*[F.col(f"{prefix}{name}").cast("double") for name in slot_names()])


def slot(series: Column | str, i: int) -> Column:
    """Reading of 0-based slot ``i``; null when the series is null or shorter."""
    return F.get(_col(series), i)


def is_finite(x: Column) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(INF))


def complete_series(series: Column | str) -> Column:
    """True when the series has 96 readings, all finite and non-null; false for a null series."""
    s = _col(series)
    return F.coalesce((F.size(s) == SLOTS) & F.forall(s, is_finite), F.lit(False))


def null_count(series: Column | str) -> Column:
    """Number of null readings in the series."""
    return F.size(F.filter(_col(series), lambda x: x.isNull()))


def nonfinite_present(series: Column | str) -> Column:
    """True when some reading is NaN or infinite."""
    return F.coalesce(
        F.exists(_col(series), lambda x: F.isnan(x) | (F.abs(x) == F.lit(INF))), F.lit(False)
    )


def series_sum(series: Column | str) -> Column:
    """Left-to-right double sum of the readings: ((x1 + x2) + x3) + ... ."""
    return F.aggregate(_col(series), F.lit(0.0), lambda acc, x: acc + x)


def pair_extremes(a: Column | str, c: Column | str) -> tuple[Column, Column]:
    """Largest and smallest of all 192 readings of a pair."""
    both = F.concat(_col(a), _col(c))
    return F.array_max(both), F.array_min(both)


def slot_gap(x: Column, y: Column) -> Column:
    """|x - y| / max(x, y) with IEEE rules and no division by zero.

    0/0 gives null (NaN never exceeds a threshold); a non-zero gap over a zero maximum is
    +Infinity, which exceeds any finite threshold.
    """
    top = F.greatest(x, y)
    return F.when(top != F.lit(0.0), F.abs(x - y) / top).when(x != y, F.lit(INF))


def slot_active(x: Column, y: Column, floor: Column) -> Column:
    return (x >= floor) & (y >= floor)


def slot_exceeds(x: Column, y: Column, floor: Column, t: Column) -> Column:
    return slot_active(x, y, floor) & F.coalesce(slot_gap(x, y) >= t, F.lit(False))


def slot_flags(a: Column | str, c: Column | str, floor: Column, t: Column) -> Column:
    """Per slot, ``struct(active, exceeds)`` booleans of a pair (96 entries, slot order)."""
    return F.zip_with(
        _col(a),
        _col(c),
        lambda x, y: F.struct(
            slot_active(x, y, floor).alias("active"), slot_exceeds(x, y, floor, t).alias("exceeds")
        ),
    )


def active_count(a: Column | str, c: Column | str, floor: Column) -> Column:
    """Slots where both phases reach the load floor."""
    return F.size(F.filter(F.zip_with(_col(a), _col(c), lambda x, y: slot_active(x, y, floor)), lambda b: b))


def exceed_count(a: Column | str, c: Column | str, floor: Column, t: Column) -> Column:
    """Active slots whose gap reaches ``t``."""
    return F.size(
        F.filter(F.zip_with(_col(a), _col(c), lambda x, y: slot_exceeds(x, y, floor, t)), lambda b: b)
    )


def judge_text(flagged: Column, numbers: list[Column], valid: Column) -> Column:
    """Verdict text: '1#' or '0#', then the evidence numbers joined by commas ('0#' if invalid).

    Doubles are written by Spark's cast, Java style: 10.0, 0.3000000000000005, 1.0E7, 1.0E-4.
    """
    evidence = F.concat_ws(",", *[n.cast("string") for n in numbers])
    return F.when(
        valid, F.concat(F.when(flagged, F.lit("1#")).otherwise(F.lit("0#")), evidence)
    ).otherwise(F.lit("0#"))
