"""Column expressions shared by every report.

Volumes and fill rates are accumulated as 64-bit fixed-point integers
(micro-cubic-metres, nano-fill units).  A double sum depends on the order in
which partitions are merged, so the same report could differ in its last digits
between two runs of the same data; integer sums are exact and associative, so
totals are reproducible on any cluster layout and re-aggregating a stored
rollup gives the same figure as aggregating the trips directly.  A 64-bit
micro-m3 sum holds 9.2e12 m3 per group; duration sums, which can exceed 64
bits, are summed as exact decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed-point scales: volumes in micro-m3, fill ratios in 1e-9 units.
VOLUME_SCALE = 1_000_000
FILL_SCALE = 1_000_000_000

# Trip statuses that mean a sensor failed (the "error" statuses of camera telemetry).
SENSOR_ERROR_STATUSES = ("NO_LPR_EVENT", "NO_VOLUME_EVENT", "CAMERA_ERROR", "MISMATCH_PLATE")

MICROS_PER_MINUTE = 60_000_000.0
MICROS_PER_HOUR = 3_600_000_000.0


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_violation(status: str | Column = "status") -> Column:
    """A violating trip has a status that is not NULL and not 'OK'."""
    s = col(status)
    return s.isNotNull() & (s != F.lit("OK"))


def is_sensor_error(status: str | Column = "status") -> Column:
    return col(status).isin(*SENSOR_ERROR_STATUSES)


def count_when(cond: Column) -> Column:
    """Rows where ``cond`` is true, 0 on no rows."""
    return F.count(F.when(cond, F.lit(1)))


def volume_units(v: str | Column) -> Column:
    """A volume in integer micro-m3; NULL stays NULL."""
    return F.round(col(v) * F.lit(float(VOLUME_SCALE))).cast("long")


def units_to_volume(units: Column) -> Column:
    return units.cast("double") / F.lit(float(VOLUME_SCALE))


def volume_sum(v: str | Column = "detected_volume_entry") -> Column:
    """Sum of non-NULL volumes, 0 when there are none."""
    return units_to_volume(F.coalesce(F.sum(volume_units(v)), F.lit(0).cast("long")))


def volume_avg(v: str | Column = "detected_volume_entry") -> Column:
    """Mean of non-NULL volumes, 0 when there are none."""
    total = units_to_volume(F.sum(volume_units(v)))
    return F.coalesce(total / F.count(col(v)), F.lit(0.0))


def resum_volume(v: str | Column) -> Column:
    """Sum of already aggregated volumes (for re-aggregating stored rollups)."""
    return volume_sum(v)


def fill_avg(volume: str | Column, capacity: str | Column) -> Column:
    """Mean of volume / capacity over rows with a volume and a capacity above 0; 0 if none."""
    q = F.when(col(capacity) > 0, col(volume) / col(capacity))
    units = F.round(q * F.lit(float(FILL_SCALE))).cast("long")
    return F.coalesce(
        F.sum(units).cast("double") / F.lit(float(FILL_SCALE)) / F.count(units), F.lit(0.0)
    )


def ratio(a: Column, b: Column) -> Column:
    """``a / b`` when ``b > 0``, else 0; never capped at 1 (safe under ANSI mode)."""
    return F.when(b > 0, a.cast("double") / b.cast("double")).otherwise(F.lit(0.0))


def duration_micros(entry: str | Column = "entry_at", exit_: str | Column = "exit_at") -> Column:
    """Microseconds from entry to exit; 0 for an open trip; negative spans are kept."""
    return F.unix_micros(F.coalesce(col(exit_), col(entry))) - F.unix_micros(col(entry))


def duration_minutes(entry: str | Column = "entry_at", exit_: str | Column = "exit_at") -> Column:
    return duration_micros(entry, exit_) / F.lit(MICROS_PER_MINUTE)


def exact_sum(c: str | Column) -> Column:
    """Sum of an integer column as DECIMAL(38, 0): exact, and no 64-bit overflow on huge groups."""
    return F.sum(col(c).cast("decimal(38,0)"))


def avg_duration_minutes(micros: str | Column = "dur_us") -> Column:
    """Mean duration in minutes from an integer microsecond column, 0 on no rows.

    Microsecond sums of billions of trips exceed 64 bits, so they are summed
    as exact decimals.
    """
    return F.coalesce(
        exact_sum(micros).cast("double") / F.count(col(micros)) / F.lit(MICROS_PER_MINUTE),
        F.lit(0.0),
    )


def hours_between(start: Column, end: Column) -> Column:
    """Fractional hours from ``start`` to ``end`` (timestamps)."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(MICROS_PER_HOUR)


def label(name: str | Column, fallback: str) -> Column:
    """A display label with a fallback for missing or NULL names."""
    return F.coalesce(col(name), F.lit(fallback))


def last_seen(entry: str | Column = "entry_at", exit_: str | Column = "exit_at") -> Column:
    """Exit time, or entry time while a trip is open."""
    return F.coalesce(col(exit_), col(entry))
