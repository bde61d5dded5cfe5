"""Operational profiles: daily contractor KPIs, site load by hour, late rows, distinct estimates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plowline.functions.measures import (
    MICROS_PER_HOUR, count_when, is_violation, volume_avg, volume_sum,
)
from plowline.functions.time import TimeRange
from plowline.operators.rollups import SKETCH_LG_K
from plowline.plans.facts import join_tickets
from plowline.functions.plates import normalize_plate
from plowline.sources.tables import Tables

LATE_AFTER_HOURS = 24


def daily_contractor_kpis(tables: Tables) -> DataFrame:
    """Per ticket contractor (NULL kept) and UTC day: trips, volume, violations, open trips, crews."""
    fact = join_tickets(tables["trips"], tables["tickets"], "left")
    return fact.groupBy("contractor_id", F.to_date("entry_at").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"),
        volume_sum().alias("volume_m3"),
        count_when(is_violation("status")).alias("violations"),
        count_when(F.col("exit_at").isNull()).alias("open_trips"),
        F.count_distinct("driver_id").alias("drivers"),
        F.count_distinct("vehicle_id").alias("vehicles"),
    )


def weekday_counts(rng: TimeRange) -> dict[int, int]:
    """Number of UTC dates from the start's date to the end's date on each ISO weekday."""
    first, last = rng.start.date(), rng.end.date()
    total = (last - first).days + 1
    counts = {}
    for iso in range(1, 8):
        offset = (iso - first.isoweekday()) % 7
        counts[iso] = 0 if offset >= total else (total - offset - 1) // 7 + 1
    return counts


def hourly_load_profile(tables: Tables, rng: TimeRange) -> DataFrame:
    """Trips and mean load per disposal site, ISO weekday and UTC hour, and trips per such day.

    The number of calendar days per weekday depends only on the range, so it
    is computed from the parameters and enters the plan as a literal map.
    """
    trips = tables.in_range("trips", "entry_at", rng)
    weekday = (F.weekday("entry_at") + 1).alias("weekday")
    per = trips.groupBy("polygon_id", weekday, F.hour("entry_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"), volume_avg().alias("avg_volume"))
    counts = weekday_counts(rng)
    days_map = F.create_map(*[x for iso, n in counts.items() for x in (F.lit(iso), F.lit(n))])
    days = days_map[F.col("weekday")].cast("long")
    return per.withColumn("days", days).withColumn(
        "trips_per_day", F.when(F.col("days") > 0, F.col("trips") / F.col("days")).otherwise(F.lit(0.0)))


def late_arrival_profile(tables: Tables) -> DataFrame:
    """Per UTC entry day: trips, rows written over 24 hours after entry, the largest delay, late share."""
    delay_us = F.unix_micros("created_at") - F.unix_micros("entry_at")
    late = delay_us > F.lit(LATE_AFTER_HOURS * 3_600_000_000)
    per = tables["trips"].groupBy(F.to_date("entry_at").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"), count_when(late).alias("late_trips"),
        (F.max(delay_us) / F.lit(MICROS_PER_HOUR)).alias("max_delay_hours"))
    return per.withColumn("late_share", F.col("late_trips") / F.col("trips"))


def estimate_distinct(c: Column) -> Column:
    """Estimated number of distinct non-NULL values, from a mergeable HyperLogLog sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, SKETCH_LG_K))


def distinct_plates_approx(tables: Tables) -> DataFrame:
    """Per camera and UTC day: estimated distinct normalized plates and exact distinct reads.

    Sketches merge map-side, so a hot camera costs one small sketch per
    partition instead of a shuffle of its plates.
    """
    reads = tables["lpr_events"].withColumn(
        "plate_key", F.when(F.col("plate_number").isNotNull(),
                            normalize_plate("plate_number")))
    per = reads.groupBy("camera_id", F.to_date("detected_at").alias("day")).agg(
        estimate_distinct(F.col("plate_key")).alias("approx_plates"),
        F.count_distinct("id").alias("reads"),
        F.count("plate_key").alias("_with_plate"))
    return per.where(F.col("_with_plate") > 0).drop("_with_plate")


def area_distinct_drivers_approx(tables: Tables, rng: TimeRange) -> DataFrame:
    """Per ticket cleaning area: exact trips and estimated true distinct drivers and vehicles."""
    trips = tables.in_range("trips", "entry_at", rng)
    fact = join_tickets(trips, tables["tickets"], "inner")
    return fact.groupBy("cleaning_area_id").agg(
        F.count(F.lit(1)).alias("trips"),
        estimate_distinct(F.col("driver_id")).alias("approx_drivers"),
        estimate_distinct(F.col("vehicle_id")).alias("approx_vehicles"))



# Reference SQL (DuckDB) stating what each report returns; tests compare the reports with it.

DAILY_CONTRACTOR_KPIS_SQL = """
SELECT tk.contractor_id, CAST(tr.entry_at AS DATE) AS day, count(*) AS trips,
       CAST(coalesce(sum(CAST(round(tr.detected_volume_entry * 1000000.0) AS BIGINT)), 0) AS DOUBLE)
         / 1000000.0 AS volume_m3,
       count(*) FILTER (WHERE tr.status IS NOT NULL AND tr.status <> 'OK') AS violations,
       count(*) FILTER (WHERE tr.exit_at IS NULL) AS open_trips,
       count(DISTINCT tr.driver_id) AS drivers, count(DISTINCT tr.vehicle_id) AS vehicles
FROM trips tr LEFT JOIN tickets tk ON tr.ticket_id = tk.id
GROUP BY 1, 2
"""

HOURLY_LOAD_PROFILE_SQL = """
WITH d AS (SELECT CAST(isodow(x) AS INTEGER) AS weekday, count(*) AS days
           FROM (SELECT unnest(range(CAST({FROM} AS DATE), CAST({TO} AS DATE) + 1, INTERVAL 1 DAY)) AS x)
           GROUP BY 1),
a AS (SELECT polygon_id, CAST(isodow(entry_at) AS INTEGER) AS weekday, CAST(hour(entry_at) AS INTEGER) AS hour,
             count(*) AS trips, {VOL_AVG} AS avg_volume
      FROM trips WHERE entry_at BETWEEN {FROM} AND {TO} GROUP BY 1, 2, 3)
SELECT a.polygon_id, a.weekday, a.hour, a.trips, a.avg_volume, coalesce(d.days, 0) AS days,
       CASE WHEN coalesce(d.days, 0) > 0 THEN CAST(a.trips AS DOUBLE) / d.days ELSE 0.0 END AS trips_per_day
FROM a LEFT JOIN d ON d.weekday = a.weekday
"""

LATE_ARRIVAL_PROFILE_SQL = """
SELECT CAST(entry_at AS DATE) AS day, count(*) AS trips,
       count(*) FILTER (WHERE epoch_us(created_at) - epoch_us(entry_at) > 86400000000) AS late_trips,
       max(epoch_us(created_at) - epoch_us(entry_at)) / 3600000000.0 AS max_delay_hours,
       CAST(count(*) FILTER (WHERE epoch_us(created_at) - epoch_us(entry_at) > 86400000000) AS DOUBLE)
         / count(*) AS late_share
FROM trips GROUP BY 1
"""
