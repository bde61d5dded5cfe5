"""Trips as intervals of time: trucks inside a site at once, and trucks on two trips at once.

A trip lasts from ``entry_at`` up to, but not including, ``exit_at``.  Open trips
are left out, since some are never closed.  Intervals are cut at the borders of
fixed time slots, so rows meet by (site, day) or (truck, slot) and no task holds
the whole history of a busy site or truck.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plowline.functions.measures import MICROS_PER_MINUTE
from plowline.sources.tables import Tables

#: Length of the time slots in which trips of one truck are compared.
SLOT_MICROS = 4 * 3600 * 1_000_000


def time_slots(start: Column, end: Column, length_us: int = SLOT_MICROS) -> Column:
    """Numbers of the slots from ``start`` to ``end`` (both included)."""
    return F.sequence(F.floor(F.unix_micros(start) / F.lit(length_us)), F.floor(F.unix_micros(end) / F.lit(length_us)))


def site_occupancy_peaks(tables: Tables) -> DataFrame:
    """Per disposal site and UTC day: trips inside, most trucks inside at once, and when first.

    A trip over midnight is inside on both days; a truck that leaves at the
    instant another enters does not add to it.  Entries and exits of an instant
    are summed before they are ordered.
    """
    closed = tables["trips"].where("polygon_id IS NOT NULL AND exit_at > entry_at")
    last = F.col("exit_at") - F.expr("INTERVAL 1 MICROSECOND")
    days = closed.select("polygon_id", "entry_at", "exit_at",
                         F.explode(F.sequence(F.to_date("entry_at"), F.to_date(last))).alias("day"))
    opens, closes = F.col("day").cast("timestamp"), F.date_add("day", 1).cast("timestamp")
    moves = F.array(
        F.struct(F.greatest("entry_at", opens).alias("at"), F.lit(1).alias("change"), F.lit(1).alias("trip")),
        F.struct(F.least("exit_at", closes).alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("trip")))
    instants = (days.select("polygon_id", "day", F.explode(moves).alias("m"))
                .groupBy("polygon_id", "day", F.col("m.at").alias("at"))
                .agg(F.sum("m.change").alias("change"), F.sum("m.trip").alias("entered")))
    running = Window.partitionBy("polygon_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    inside = instants.withColumn("inside", F.sum("change").over(running))
    top = F.max(F.struct("inside", (-F.unix_micros("at")).alias("earliest"))).alias("top")
    return inside.groupBy("polygon_id", "day").agg(F.sum("entered").alias("trips"), top).select(
        "polygon_id", "day", "trips", F.col("top.inside").alias("peak_trucks"),
        F.timestamp_micros(-F.col("top.earliest")).alias("peak_at"))


def vehicle_overlapping_trips(tables: Tables) -> DataFrame:
    """Pairs of trips that one truck is recorded on at the same time.

    Two trips can share several slots; their pair comes from the slot in which
    the overlap starts, so it occurs once and needs no later deduplication.
    """
    closed = (tables["trips"].where("vehicle_id IS NOT NULL AND exit_at > entry_at")
              .select("id", "vehicle_id", "polygon_id", "entry_at", "exit_at"))
    slots = closed.withColumn("slot", F.explode(time_slots(F.col("entry_at"), F.col("exit_at"))))
    a, b = slots.alias("a"), slots.alias("b")
    start, end = F.greatest("a.entry_at", "b.entry_at"), F.least("a.exit_at", "b.exit_at")
    pairs = a.join(b, (F.col("a.vehicle_id") == F.col("b.vehicle_id")) & (F.col("a.slot") == F.col("b.slot"))
                   & (F.col("a.id") < F.col("b.id")) & (F.col("a.entry_at") < F.col("b.exit_at"))
                   & (F.col("b.entry_at") < F.col("a.exit_at")))
    first_shared = F.col("a.slot") == F.floor(F.unix_micros(start) / F.lit(SLOT_MICROS))
    return pairs.where(first_shared).select(
        F.col("a.id").alias("trip_a"), F.col("b.id").alias("trip_b"), F.col("a.vehicle_id").alias("vehicle_id"),
        start.alias("overlap_start"),
        ((F.unix_micros(end) - F.unix_micros(start)) / F.lit(MICROS_PER_MINUTE)).alias("overlap_minutes"),
        F.coalesce(F.col("a.polygon_id") != F.col("b.polygon_id"), F.lit(False)).alias("different_sites"))


# Reference SQL (DuckDB) stating what each report returns; tests compare the reports with it.

SITE_OCCUPANCY_PEAKS_SQL = """
WITH t AS (SELECT polygon_id, entry_at, exit_at FROM trips WHERE polygon_id IS NOT NULL AND exit_at > entry_at),
d AS (SELECT polygon_id, entry_at, exit_at,
             unnest(generate_series(date_trunc('day', entry_at), exit_at - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day
      FROM t),
p AS (SELECT polygon_id, day, greatest(entry_at, day) AS since, exit_at FROM d),
n AS (SELECT i.polygon_id, i.day, i.since, count(*) AS inside
      FROM (SELECT DISTINCT polygon_id, day, since FROM p) i
      JOIN p ON p.polygon_id = i.polygon_id AND p.day = i.day AND p.since <= i.since AND p.exit_at > i.since
      GROUP BY ALL),
c AS (SELECT polygon_id, day, count(*) AS trips FROM p GROUP BY ALL)
SELECT n.polygon_id, CAST(n.day AS DATE) AS day, any_value(c.trips) AS trips, max(n.inside) AS peak_trucks,
       arg_max(n.since, (n.inside, -epoch_us(n.since))) AS peak_at
FROM n JOIN c ON c.polygon_id = n.polygon_id AND c.day = n.day
GROUP BY n.polygon_id, n.day
"""

VEHICLE_OVERLAPPING_TRIPS_SQL = """
SELECT a.id AS trip_a, b.id AS trip_b, a.vehicle_id, greatest(a.entry_at, b.entry_at) AS overlap_start,
       (epoch_us(least(a.exit_at, b.exit_at)) - epoch_us(greatest(a.entry_at, b.entry_at))) / 60000000.0
         AS overlap_minutes,
       coalesce(a.polygon_id <> b.polygon_id, FALSE) AS different_sites
FROM trips a JOIN trips b ON a.vehicle_id = b.vehicle_id AND a.id < b.id
  AND a.entry_at < b.exit_at AND b.entry_at < a.exit_at
WHERE a.exit_at > a.entry_at AND b.exit_at > b.entry_at
"""
