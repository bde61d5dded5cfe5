"""Parameters of a scheduled report job.

A job reads its parameters from a :class:`JobParams`; when none is given they
come from the Spark configuration (``--conf plowline.role=KGU_ZKH_ADMIN``
etc.), falling back to these defaults:

* role ``AKIMAT_ADMIN`` (city-wide scope);
* ``as_of`` = the newest trip entry in the data, so replaying an archived
  season reproduces the same report, and the range end defaults to it;
* a missing range start is the first day with a trip, so a job covers all trips,
  unless ``default_days`` sets a length; ``max_days``, if set, shortens longer ranges.

Parameters are resolved to literals before any plan is built, so range
predicates reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from plowline.functions.time import (
    TimeRange, as_utc, normalize_grain, normalize_range,
)
from plowline.plans.scope import Scope, resolve_role
from plowline.sources.tables import Tables

CONF_PREFIX = "plowline."
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


@dataclass(frozen=True)
class JobParams:
    role: str = "AKIMAT_ADMIN"
    org_id: int | None = None
    start: dt.datetime | None = None
    end: dt.datetime | None = None
    as_of: dt.datetime | None = None
    default_days: int | None = None
    max_days: int | None = None
    grain: str = "day"
    contractor_id: int | None = None
    driver_id: int | None = None
    trip_id: int | None = None
    scope_override: Scope | None = None
    rebuild: bool = False
    days: tuple[dt.date, ...] | None = None

    @classmethod
    def from_conf(cls, spark: SparkSession) -> JobParams:
        """Parameters from ``plowline.*`` Spark settings; unset ones keep their defaults."""
        def get(name):
            return spark.conf.get(CONF_PREFIX + name, None)

        kwargs = {}
        for name in ("role", "grain"):
            if get(name):
                kwargs[name] = get(name)
        for name in ("org_id", "contractor_id", "driver_id", "trip_id", "default_days", "max_days"):
            if get(name):
                kwargs[name] = int(get(name))
        for name in ("start", "end", "as_of"):
            if get(name):
                kwargs[name] = as_utc(get(name))
        if get("rebuild"):
            kwargs["rebuild"] = get("rebuild").lower() in ("1", "true", "yes")
        if get("days"):
            kwargs["days"] = tuple(dt.date.fromisoformat(d.strip()) for d in get("days").split(","))
        return cls(**kwargs)

    def with_(self, **changes) -> JobParams:
        return replace(self, **changes)

    def scope(self) -> Scope:
        """The caller's scope: an explicit scope when given, else the one the role maps to."""
        if self.scope_override is not None:
            return self.scope_override
        return resolve_role(self.role, self.org_id)

    def resolved_as_of(self, tables: Tables) -> dt.datetime:
        if self.as_of is not None:
            return as_utc(self.as_of)
        newest = tables["trips"].agg(F.unix_micros(F.max("entry_at")).alias("m")).first()["m"]
        if newest is None:
            return dt.datetime.now(dt.timezone.utc)
        return EPOCH + dt.timedelta(microseconds=newest)

    def time_range(self, tables: Tables) -> TimeRange:
        as_of = self.resolved_as_of(tables) if self.end is None else as_utc(self.end)
        start = self.start
        if start is None and self.default_days is None:
            # The start of the day: rollup buckets begin there.
            first = tables["trips"].agg(F.unix_micros(F.date_trunc("day", F.min("entry_at"))).alias("m")).first()["m"]
            start = as_of if first is None else EPOCH + dt.timedelta(microseconds=first)
        return normalize_range(start, self.end, as_of, self.default_days or 0, self.max_days)

    def refresh_days(self, tables: Tables) -> tuple[dt.date, ...]:
        """Days to recompute: the given ones, else the seven UTC days ending at ``as_of``."""
        if self.days is not None:
            return self.days
        last = self.resolved_as_of(tables).date()
        return tuple(last - dt.timedelta(days=n) for n in range(6, -1, -1))

    @property
    def series_grain(self) -> str:
        return normalize_grain(self.grain)
