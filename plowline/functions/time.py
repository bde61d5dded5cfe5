"""Report time ranges and series grains.

A report covers an inclusive instant range.  ``normalize_range`` turns the
caller's optional bounds into a bounded range in four steps, in order: a
missing end is ``as_of``; a missing start is the end minus the default span; a
start after the end becomes the end minus 24 hours; and, only if the caller sets
a maximum span, a longer range is shortened to end minus the maximum.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_RANGE_DAYS = 7
GRAINS = ("day", "week", "month")

UTC = dt.timezone.utc


def as_utc(value: dt.datetime | str) -> dt.datetime:
    """Parse or tag an instant as UTC (naive values are taken to be UTC)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


@dataclass(frozen=True)
class TimeRange:
    """An inclusive range of UTC instants."""

    start: dt.datetime
    end: dt.datetime

    def __post_init__(self):
        object.__setattr__(self, "start", as_utc(self.start))
        object.__setattr__(self, "end", as_utc(self.end))

    @property
    def hours(self) -> float:
        return ((self.end - self.start) // dt.timedelta(microseconds=1)) / 3_600_000_000

    def lit_start(self) -> Column:
        return F.lit(self.start)

    def lit_end(self) -> Column:
        return F.lit(self.end)

    def contains(self, c: str | Column) -> Column:
        """``start <= c <= end``; a literal predicate, so it reaches the Parquet scan."""
        c = F.col(c) if isinstance(c, str) else c
        return (c >= self.lit_start()) & (c <= self.lit_end())


def normalize_range(start: dt.datetime | str | None, end: dt.datetime | str | None,
                    as_of: dt.datetime | str, default_days: int = DEFAULT_RANGE_DAYS,
                    max_days: int | None = None) -> TimeRange:
    """Bound a caller's range (see the module docstring for the four rules)."""
    to_ts = as_utc(end) if end is not None else as_utc(as_of)
    from_ts = as_utc(start) if start is not None else to_ts - dt.timedelta(days=default_days)
    if to_ts < from_ts:
        from_ts = to_ts - dt.timedelta(hours=24)
    if max_days is not None and to_ts - from_ts > dt.timedelta(days=max_days):
        from_ts = to_ts - dt.timedelta(days=max_days)
    return TimeRange(from_ts, to_ts)


def normalize_grain(grain: str | None) -> str:
    """'day', 'week' or 'month'; anything else means 'day'."""
    return grain if grain in GRAINS else "day"


def truncate(grain: str, c: str | Column) -> Column:
    """Start of the UTC day, Monday week or month holding ``c``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_trunc(normalize_grain(grain), c)


def day_start(c: str | Column) -> Column:
    return truncate("day", c)


def day_bucket_in_range(bucket: str | Column, rng: TimeRange) -> Column:
    """Rollup day buckets compared with the raw range: a mid-day start drops its day."""
    return rng.contains(bucket)
