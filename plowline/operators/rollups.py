"""The four daily rollups and the series that read them.

Each rollup covers all trip history, unscoped, keyed by the UTC day of
``entry_at`` (``bucket``) and by the ticket's ownership columns
(``contractor_id``, ``created_by_org_id``) so that any caller's scope can be
applied later.  NULL keys form groups like any other value.  All of them are a
single hash aggregate with map-side partial aggregation, so a hot camera or
contractor is pre-combined before the shuffle.

Readers (series, breakdowns, area KPIs) take a rollup DataFrame, either
computed live here or read back from a stored table (see
:mod:`plowline.sources.rollup_store`), filter its day buckets by the range and
apply the scope to the rollup's own ownership columns.  Because buckets are
day starts, a mid-day range start drops that whole day and a range end keeps
its whole day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plowline.functions.measures import (
    count_when, is_violation, last_seen, resum_volume, volume_sum,
)
from plowline.functions.ranking import with_share
from plowline.functions.time import TimeRange, day_start, normalize_grain, truncate
from plowline.plans.facts import TICKET_COLUMNS, join_tickets
from plowline.plans.scope import Scope, scope_rollups
from plowline.sources.tables import Tables

# Size of the HyperLogLog sketches behind distinct estimates: 2^14 buckets give
# a relative standard error near 0.8%, so estimates stay well inside 5% of the
# exact count; small groups are held as exact coupon lists inside the sketch.
SKETCH_LG_K = 14

ROLLUP_NAMES = ("trip_daily", "violation_daily", "contract_daily", "area_daily")


def _measures():
    return [
        F.count(F.lit(1)).alias("total_trips"),
        volume_sum("detected_volume_entry").alias("total_volume_m3"),
        count_when(is_violation("status")).alias("violation_count"),
    ]


def trip_daily(tables: Tables, trips: DataFrame | None = None) -> DataFrame:
    """Daily trips, volume and violations by owner, area, driver, vehicle and site.

    Trips are left-joined to their ticket; open trips count.  ``trips`` may be
    given to roll up a subset (for example the days touched by changed rows).
    """
    trips = tables["trips"] if trips is None else trips
    fact = join_tickets(trips, tables["tickets"], "left")
    return fact.groupBy(
        day_start("entry_at").alias("bucket"), "contractor_id", "created_by_org_id",
        "cleaning_area_id", "driver_id", "vehicle_id", "polygon_id",
    ).agg(*_measures())


def violation_daily(tables: Tables, trips: DataFrame | None = None) -> DataFrame:
    """Daily count of violating trips by owner, area, driver and violation type."""
    trips = tables["trips"] if trips is None else trips
    fact = join_tickets(trips.where(is_violation("status")), tables["tickets"], "left")
    return fact.groupBy(
        day_start("entry_at").alias("bucket"), "contractor_id", "created_by_org_id",
        "cleaning_area_id", "driver_id", F.col("status").alias("violation_type"),
    ).agg(F.count(F.lit(1)).alias("violation_count"))


def contract_daily(tables: Tables, trips: DataFrame | None = None) -> DataFrame:
    """Daily trip totals per contract and owner; trips without an existing ticket are dropped."""
    trips = tables["trips"] if trips is None else trips
    fact = join_tickets(trips, tables["tickets"], "inner")
    return fact.groupBy(
        day_start("entry_at").alias("bucket"), "contract_id", "contractor_id",
        "created_by_org_id",
    ).agg(*_measures())


def area_daily(tables: Tables, trips: DataFrame | None = None) -> DataFrame:
    """Daily activity per cleaning area and owner with exact distinct drivers and vehicles."""
    trips = tables["trips"] if trips is None else trips
    fact = join_tickets(trips, tables["tickets"], "inner")
    return fact.groupBy(
        day_start("entry_at").alias("bucket"), "cleaning_area_id", "contractor_id",
        "created_by_org_id",
    ).agg(
        *_measures(),
        F.count_distinct("driver_id").alias("active_drivers"),
        F.count_distinct("vehicle_id").alias("active_vehicles"),
        F.min("entry_at").alias("first_entry_at"),
        F.max(last_seen()).alias("last_exit_at"),
    )


def area_crews(tables: Tables, trips: DataFrame | None = None) -> DataFrame:
    """Daily trips per cleaning area with mergeable summaries of its drivers and vehicles.

    Distinct counts of days cannot be added up, since a driver works on several;
    these summaries can be merged over any days, at about 1 % error.
    """
    trips = tables["trips"] if trips is None else trips
    fact = join_tickets(trips, tables["tickets"], "inner")
    return fact.groupBy(day_start("entry_at").alias("bucket"), "cleaning_area_id").agg(
        F.count(F.lit(1)).alias("total_trips"), F.hll_sketch_agg("driver_id", SKETCH_LG_K).alias("drivers"),
        F.hll_sketch_agg("vehicle_id", SKETCH_LG_K).alias("vehicles"))


def area_crews_by_period(area_crews_rows: DataFrame) -> DataFrame:
    """Trips and distinct drivers and vehicles per cleaning area and day, week and month, from the daily summaries."""
    grain = F.explode(F.array(*map(F.lit, ("day", "week", "month")))).alias("grain")
    periods = area_crews_rows.select("*", grain).withColumn("bucket", F.expr("date_trunc(grain, bucket)"))
    return periods.groupBy("grain", "bucket", "cleaning_area_id").agg(
        F.sum("total_trips").cast("long").alias("trips"),
        *[F.hll_sketch_estimate(F.hll_union_agg(crew)).alias(f"approx_{crew}") for crew in ("drivers", "vehicles")])


def bucket_entries(rng: TimeRange) -> TimeRange:
    """The entry times whose UTC day bucket lies in ``rng``.

    ``from <= day(entry_at) <= to`` holds exactly for entries from the first
    day start at or after ``from`` to the end of the day holding ``to``; as a
    plain range on ``entry_at`` it reaches the Parquet scan and day partitions.
    """
    first = dt.datetime.combine(rng.start.date(), dt.time(), dt.timezone.utc)
    if first < rng.start:
        first += dt.timedelta(days=1)
    last = dt.datetime.combine(rng.end.date(), dt.time(), dt.timezone.utc)
    return TimeRange(first, last + dt.timedelta(days=1) - dt.timedelta(microseconds=1))


def live_rollup(tables: Tables, name: str, rng: TimeRange | None = None) -> DataFrame:
    """A rollup computed from current trips; with ``rng``, only the days a range reader keeps."""
    if rng is None:
        return ROLLUPS[name](tables)
    return ROLLUPS[name](tables, tables.in_range("trips", "entry_at", bucket_entries(rng)))


def daily_totals(tables: Tables, rng: TimeRange, scope: Scope, *keys: str, only_violations: bool = False) -> DataFrame:
    """Trips, volume and violations by day and ``keys`` alone, for readers that need no finer rollup.

    The ownership columns that ``scope`` is judged by are added for callers other
    than the city.  Without any ticket column, trips are not joined to tickets.
    """
    trips = tables.in_range("trips", "entry_at", bucket_entries(rng))
    if only_violations:
        trips = trips.where(is_violation("status"))
    wanted = list(dict.fromkeys([*keys, *([] if scope.sees_all else ["contractor_id", "created_by_org_id"])]))
    if set(wanted) & set(TICKET_COLUMNS):
        trips = join_tickets(trips, tables["tickets"], "left")
    violation_type = [F.col("status").alias("violation_type")] if only_violations else []
    return trips.groupBy(day_start("entry_at").alias("bucket"), *wanted, *violation_type).agg(*_measures())


def trip_totals(tables: Tables, rng: TimeRange, scope: Scope, contractor_id=None, driver_id=None) -> DataFrame:
    """Daily trip totals by the columns that a series' scope and filters look at."""
    filters = {"contractor_id": contractor_id, "driver_id": driver_id}
    return daily_totals(tables, rng, scope, *[name for name, value in filters.items() if value is not None])


ROLLUPS = {
    "trip_daily": trip_daily,
    "violation_daily": violation_daily,
    "contract_daily": contract_daily,
    "area_daily": area_daily,
    "area_crews": area_crews,
}


def _rollup_input(rollup: DataFrame, organizations: DataFrame, scope: Scope,
                  rng: TimeRange | None) -> DataFrame:
    rows = rollup if rng is None else rollup.where(rng.contains("bucket"))
    return scope_rollups(rows, scope, organizations)


def trip_series(trip_daily_rows: DataFrame, organizations: DataFrame, scope: Scope,
                rng: TimeRange, grain: str = "day", contractor_id=None, driver_id=None,
                with_volume: bool = False) -> DataFrame:
    """Trips (and optionally volume) per day, Monday week or month, ascending.

    Groups by the truncated bucket expression, so a week or month gives one
    row, not one row per day.
    """
    rows = _rollup_input(trip_daily_rows, organizations, scope, rng)
    if contractor_id is not None:
        rows = rows.where(F.col("contractor_id") == F.lit(contractor_id))
    if driver_id is not None:
        rows = rows.where(F.col("driver_id") == F.lit(driver_id))
    aggs = [F.sum("total_trips").cast("long").alias("count")]
    if with_volume:
        aggs.append(resum_volume("total_volume_m3").alias("value"))
    return (rows.groupBy(truncate(normalize_grain(grain), "bucket").alias("bucket"))
            .agg(*aggs).orderBy("bucket"))


def violation_series(violation_daily_rows: DataFrame, organizations: DataFrame, scope: Scope,
                     rng: TimeRange, grain: str = "day") -> DataFrame:
    """Violations per day, Monday week or month from the daily violation rollup, ascending."""
    rows = _rollup_input(violation_daily_rows, organizations, scope, rng)
    return (rows.groupBy(truncate(normalize_grain(grain), "bucket").alias("bucket"))
            .agg(F.sum("violation_count").cast("long").alias("count")).orderBy("bucket"))


def violation_breakdown(violation_daily_rows: DataFrame, organizations: DataFrame,
                        scope: Scope, rng: TimeRange) -> DataFrame:
    """Violations by type with each type's share of all returned violations.

    The share's denominator is a window over the handful of violation types
    left after aggregation, never over raw trips.
    """
    rows = _rollup_input(violation_daily_rows, organizations, scope, rng)
    per_type = rows.groupBy(F.col("violation_type").alias("type")).agg(
        F.sum("violation_count").cast("long").alias("count"))
    return with_share(per_type, "count").orderBy(F.desc("count"), F.asc_nulls_last("type"))


def trip_series_by_contractor(trip_daily_rows: DataFrame, rng: TimeRange,
                              grain: str = "day") -> DataFrame:
    """Trips, volume and violations per contractor per day, week or month (unscoped)."""
    rows = trip_daily_rows.where(rng.contains("bucket"))
    return rows.groupBy(
        "contractor_id", truncate(normalize_grain(grain), "bucket").alias("bucket")
    ).agg(
        F.sum("total_trips").cast("long").alias("trips"),
        resum_volume("total_volume_m3").alias("volume_m3"),
        F.sum("violation_count").cast("long").alias("violations"),
    )


# Reference SQL (DuckDB) stating what each report returns; tests compare the reports with it.

TRIP_DAILY_SQL = """
SELECT date_trunc('day', tr.entry_at) AS bucket, tk.contractor_id, tk.created_by_org_id,
       tk.cleaning_area_id, tr.driver_id, tr.vehicle_id, tr.polygon_id, count(*) AS total_trips,
       CAST(coalesce(sum(CAST(round(tr.detected_volume_entry * 1000000.0) AS BIGINT)), 0) AS DOUBLE)
         / 1000000.0 AS total_volume_m3,
       count(*) FILTER (WHERE tr.status IS NOT NULL AND tr.status <> 'OK') AS violation_count
FROM trips tr LEFT JOIN tickets tk ON tr.ticket_id = tk.id
GROUP BY ALL
"""

VIOLATION_DAILY_SQL = """
SELECT date_trunc('day', tr.entry_at) AS bucket, tk.contractor_id, tk.created_by_org_id,
       tk.cleaning_area_id, tr.driver_id, tr.status AS violation_type, count(*) AS violation_count
FROM trips tr LEFT JOIN tickets tk ON tr.ticket_id = tk.id
WHERE tr.status IS NOT NULL AND tr.status <> 'OK'
GROUP BY ALL
"""

CONTRACT_DAILY_SQL = """
SELECT date_trunc('day', tr.entry_at) AS bucket, tk.contract_id, tk.contractor_id, tk.created_by_org_id,
       count(*) AS total_trips,
       CAST(coalesce(sum(CAST(round(tr.detected_volume_entry * 1000000.0) AS BIGINT)), 0) AS DOUBLE)
         / 1000000.0 AS total_volume_m3,
       count(*) FILTER (WHERE tr.status IS NOT NULL AND tr.status <> 'OK') AS violation_count
FROM trips tr JOIN tickets tk ON tr.ticket_id = tk.id
GROUP BY ALL
"""

AREA_DAILY_SQL = """
SELECT date_trunc('day', tr.entry_at) AS bucket, tk.cleaning_area_id, tk.contractor_id,
       tk.created_by_org_id, count(*) AS total_trips,
       CAST(coalesce(sum(CAST(round(tr.detected_volume_entry * 1000000.0) AS BIGINT)), 0) AS DOUBLE)
         / 1000000.0 AS total_volume_m3,
       count(*) FILTER (WHERE tr.status IS NOT NULL AND tr.status <> 'OK') AS violation_count,
       count(DISTINCT tr.driver_id) AS active_drivers, count(DISTINCT tr.vehicle_id) AS active_vehicles,
       min(tr.entry_at) AS first_entry_at, max(coalesce(tr.exit_at, tr.entry_at)) AS last_exit_at
FROM trips tr JOIN tickets tk ON tr.ticket_id = tk.id
GROUP BY ALL
"""

SCOPE_ROLLUPS_SQL = "SELECT * FROM (" + TRIP_DAILY_SQL + ") WHERE ({SCOPE})"

TRIP_SERIES_SQL = """
SELECT date_trunc('{GRAIN}', bucket) AS bucket, CAST(sum(total_trips) AS BIGINT) AS count
FROM (""" + TRIP_DAILY_SQL + """)
WHERE bucket BETWEEN {FROM} AND {TO} AND ({SCOPE}) {ENTITY}
GROUP BY 1
"""

TRIP_VOLUME_SERIES_SQL = """
SELECT date_trunc('{GRAIN}', bucket) AS bucket, CAST(sum(total_trips) AS BIGINT) AS count,
       CAST(sum(CAST(round(total_volume_m3 * 1000000.0) AS BIGINT)) AS DOUBLE) / 1000000.0 AS value
FROM (""" + TRIP_DAILY_SQL + """)
WHERE bucket BETWEEN {FROM} AND {TO} AND ({SCOPE}) {ENTITY}
GROUP BY 1
"""

VIOLATION_SERIES_SQL = """
SELECT date_trunc('{GRAIN}', bucket) AS bucket, CAST(sum(violation_count) AS BIGINT) AS count
FROM (""" + VIOLATION_DAILY_SQL + """)
WHERE bucket BETWEEN {FROM} AND {TO} AND ({SCOPE})
GROUP BY 1
"""

VIOLATION_BREAKDOWN_SQL = """
WITH a AS (
  SELECT violation_type AS type, CAST(sum(violation_count) AS BIGINT) AS count
  FROM (""" + VIOLATION_DAILY_SQL + """)
  WHERE bucket BETWEEN {FROM} AND {TO} AND ({SCOPE}) GROUP BY violation_type
)
SELECT type, count, CAST(count AS DOUBLE) / sum(count) OVER () AS share FROM a
"""

TRIP_SERIES_BY_CONTRACTOR_SQL = """
SELECT contractor_id, date_trunc('{GRAIN}', bucket) AS bucket, CAST(sum(total_trips) AS BIGINT) AS trips,
       CAST(sum(CAST(round(total_volume_m3 * 1000000.0) AS BIGINT)) AS DOUBLE) / 1000000.0 AS volume_m3,
       CAST(sum(violation_count) AS BIGINT) AS violations
FROM (""" + TRIP_DAILY_SQL + """)
WHERE bucket BETWEEN {FROM} AND {TO}
GROUP BY 1, 2
"""
