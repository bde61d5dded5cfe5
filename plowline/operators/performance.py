"""Contractor, driver, vehicle and area performance and registers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plowline.functions.measures import (
    MICROS_PER_HOUR, avg_duration_minutes, count_when, duration_micros, fill_avg,
    hours_between, is_violation, label, ratio, resum_volume, volume_avg,
)
from plowline.functions.ranking import top_k
from plowline.functions.time import TimeRange
from plowline.plans.facts import trip_fact
from plowline.plans.scope import Scope, scope_rollups
from plowline.sources.tables import Tables

# Hours a truck is assumed busy per trip when estimating idle time of the range.
HOURS_PER_TRIP = 1.5


def _rates(extra=()):
    return [
        F.count(F.lit(1)).alias("trip_count"),
        volume_avg().alias("avg_volume"),
        count_when(is_violation("status")).alias("_viol"),
        *extra,
    ]


def contractor_performance(tables: Tables, scope: Scope, rng: TimeRange, k: int = 10) -> DataFrame:
    """Top ``k`` ticket contractors by trips: mean load, violation rate, drivers, utilization.

    ``utilization`` is trips divided by the row limit ``k``, as the reports
    have always defined it.
    """
    fact = trip_fact(tables, scope, rng, "left").where(F.col("contractor_id").isNotNull())
    per = fact.groupBy("contractor_id").agg(
        *_rates([F.count_distinct("driver_id").alias("active_drivers")]))
    top = top_k(per, "trip_count", "contractor_id", k)
    names = tables["organizations"].select(F.col("id").alias("o_id"), F.col("name").alias("o_name"))
    return (top.join(names, top["contractor_id"] == names["o_id"], "left")
            .select("contractor_id", label("o_name", "Contractor").alias("contractor_name"),
                    "trip_count", "avg_volume",
                    ratio(F.col("_viol"), F.col("trip_count")).alias("violation_rate"),
                    "active_drivers",
                    (F.col("trip_count") / F.lit(float(max(k, 1)))).alias("utilization"))
            .orderBy(F.desc("trip_count"), F.asc("contractor_id")))


def driver_performance(tables: Tables, scope: Scope, rng: TimeRange, k: int = 10) -> DataFrame:
    """Top ``k`` drivers by trips: mean load, violation rate and mean duration."""
    fact = (trip_fact(tables, scope, rng, None).where(F.col("driver_id").isNotNull())
            .withColumn("dur_us", duration_micros()))
    per = fact.groupBy("driver_id").agg(*_rates([avg_duration_minutes("dur_us").alias("avg_dur")]))
    top = top_k(per, "trip_count", "driver_id", k)
    names = tables["drivers"].select(F.col("id").alias("d_id"), F.col("full_name").alias("d_name"))
    return (top.join(names, top["driver_id"] == names["d_id"], "left")
            .select("driver_id", label("d_name", "Driver").alias("driver_name"), "trip_count",
                    "avg_volume", ratio(F.col("_viol"), F.col("trip_count")).alias("violation_rate"),
                    F.col("avg_dur").alias("avg_duration_minutes"))
            .orderBy(F.desc("trip_count"), F.asc("driver_id")))


def _with_capacity(tables: Tables, fact: DataFrame) -> DataFrame:
    caps = tables["vehicles"].select(F.col("id").alias("cap_id"), F.col("body_volume_m3").alias("_cap"))
    return fact.join(caps, fact["vehicle_id"] == caps["cap_id"], "left")


def vehicle_performance(tables: Tables, scope: Scope, rng: TimeRange, k: int = 10) -> DataFrame:
    """Top ``k`` vehicles by trips: fill rate, violation rate and idle hours of the range.

    Idle hours are the range's hours minus 1.5 hours per trip, floored at 0.
    """
    fact = _with_capacity(tables, trip_fact(tables, scope, rng, None).where(F.col("vehicle_id").isNotNull()))
    per = fact.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("trip_count"),
        fill_avg("detected_volume_entry", "_cap").alias("avg_fill_rate"),
        count_when(is_violation("status")).alias("_viol"))
    top = top_k(per, "trip_count", "vehicle_id", k)
    plates = tables["vehicles"].select(F.col("id").alias("p_id"), F.col("plate_number").alias("p_plate"))
    idle = F.greatest(F.lit(rng.hours) - F.lit(HOURS_PER_TRIP) * F.col("trip_count"), F.lit(0.0))
    return (top.join(plates, top["vehicle_id"] == plates["p_id"], "left")
            .select("vehicle_id", label("p_plate", "Vehicle").alias("plate_number"), "trip_count",
                    "avg_fill_rate", ratio(F.col("_viol"), F.col("trip_count")).alias("violation_rate"),
                    idle.alias("idle_hours"))
            .orderBy(F.desc("trip_count"), F.asc("vehicle_id")))


def driver_kpis(tables: Tables, scope: Scope, rng: TimeRange, contractor_id=None,
                driver_id=None) -> DataFrame:
    """Register of every (driver, ticket contractor) pair with trips in range; no limit."""
    fact = trip_fact(tables, scope, rng, "left").where(F.col("driver_id").isNotNull())
    if contractor_id is not None:
        fact = fact.where(F.col("contractor_id") == F.lit(contractor_id))
    if driver_id is not None:
        fact = fact.where(F.col("driver_id") == F.lit(driver_id))
    fact = fact.withColumn("dur_us", duration_micros())
    per = fact.groupBy("driver_id", "contractor_id").agg(
        *_rates([avg_duration_minutes("dur_us").alias("avg_duration_minutes"),
                 F.max("entry_at").alias("last_trip_at")]))
    drivers = tables["drivers"].select(F.col("id").alias("d_id"), F.col("full_name").alias("d_name"))
    orgs = tables["organizations"].select(F.col("id").alias("o_id"), F.col("name").alias("contractor_name"))
    return (per.join(drivers, per["driver_id"] == drivers["d_id"], "left")
            .join(orgs, per["contractor_id"] == orgs["o_id"], "left")
            .select("driver_id", "contractor_id", label("d_name", "Driver").alias("driver_name"),
                    "contractor_name", "trip_count", "avg_volume",
                    ratio(F.col("_viol"), F.col("trip_count")).alias("violation_rate"),
                    "avg_duration_minutes", "last_trip_at"))


def vehicle_kpis(tables: Tables, scope: Scope, rng: TimeRange, contractor_id=None) -> DataFrame:
    """Register of every (vehicle, ticket contractor) pair with trips in range; no limit.

    Idle hours run from the pair's latest entry to the range end, floored at 0.
    """
    fact = trip_fact(tables, scope, rng, "left").where(F.col("vehicle_id").isNotNull())
    if contractor_id is not None:
        fact = fact.where(F.col("contractor_id") == F.lit(contractor_id))
    fact = _with_capacity(tables, fact)
    per = fact.groupBy("vehicle_id", "contractor_id").agg(
        F.count(F.lit(1)).alias("trip_count"),
        fill_avg("detected_volume_entry", "_cap").alias("avg_fill_rate"),
        count_when(is_violation("status")).alias("_viol"),
        F.max("entry_at").alias("last_trip_at"))
    plates = tables["vehicles"].select(F.col("id").alias("p_id"), F.col("plate_number").alias("p_plate"))
    orgs = tables["organizations"].select(F.col("id").alias("o_id"), F.col("name").alias("contractor_name"))
    idle = F.greatest(hours_between(F.col("last_trip_at"), rng.lit_end()), F.lit(0.0))
    return (per.join(plates, per["vehicle_id"] == plates["p_id"], "left")
            .join(orgs, per["contractor_id"] == orgs["o_id"], "left")
            .select("vehicle_id", "contractor_id", label("p_plate", "Vehicle").alias("plate_number"),
                    "contractor_name", "trip_count", "avg_fill_rate",
                    ratio(F.col("_viol"), F.col("trip_count")).alias("violation_rate"),
                    idle.alias("idle_hours"), "last_trip_at"))


def area_kpis(area_daily_rows: DataFrame, tables: Tables, scope: Scope, rng: TimeRange) -> DataFrame:
    """Per cleaning area from the daily area rollup: trips, volume, violations, crews, timing.

    Drivers and vehicles are sums of per-day, per-owner distinct counts, so
    they can exceed the true number of distinct drivers.  The cleaning interval
    is the hours from first entry to last exit divided by the trip count (when
    there is more than one trip and the span is positive); idle hours run from
    the last exit to the range end.  Names that are NULL or empty read
    'Cleaning area'; geometry is passed through as GeoJSON text.
    """
    rows = scope_rollups(area_daily_rows.where(rng.contains("bucket")), scope, tables["organizations"])
    per = rows.groupBy("cleaning_area_id").agg(
        F.sum("total_trips").cast("long").alias("trip_count"),
        resum_volume("total_volume_m3").alias("total_volume_m3"),
        F.sum("violation_count").cast("long").alias("violation_count"),
        F.sum("active_drivers").cast("long").alias("active_drivers"),
        F.sum("active_vehicles").cast("long").alias("active_vehicles"),
        F.min("first_entry_at").alias("_first"),
        F.max("last_exit_at").alias("last_trip_at"),
    )
    span_us = F.unix_micros(F.col("last_trip_at")) - F.unix_micros(F.col("_first"))
    interval = F.when((F.col("trip_count") > 1) & (span_us > 0),
                      span_us / F.lit(MICROS_PER_HOUR) / F.col("trip_count")).otherwise(F.lit(0.0))
    idle = F.greatest(hours_between(F.col("last_trip_at"), rng.lit_end()), F.lit(0.0))
    areas = tables["cleaning_areas"].select(
        F.col("id").alias("a_id"), F.col("name").alias("a_name"), "description",
        F.col("geometry").alias("geometry_geojson"))
    name = F.when(F.col("a_id").isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(F.nullif(F.col("a_name"), F.lit("")), F.lit("Cleaning area")))
    return (per.join(areas, per["cleaning_area_id"] == areas["a_id"], "left")
            .select("cleaning_area_id", name.alias("name"), "description", "trip_count",
                    "total_volume_m3", "violation_count", "active_drivers", "active_vehicles",
                    interval.alias("avg_interval_hours"), idle.alias("idle_hours"),
                    "last_trip_at", "geometry_geojson"))


# Reference SQL (DuckDB) stating what each report returns; tests compare the reports with it.

_FILL = ("coalesce(CAST(sum(CAST(round(CASE WHEN cap > 0 THEN detected_volume_entry / cap END "
         "* 1000000000.0) AS BIGINT)) AS DOUBLE) / 1000000000.0 / "
         "count(CASE WHEN cap > 0 THEN detected_volume_entry / cap END), 0.0)")

CONTRACTOR_PERFORMANCE_SQL = """
WITH a AS (
  SELECT contractor_id, count(*) AS trip_count, {VOL_AVG} AS avg_volume,
         count(*) FILTER (WHERE {VIOL}) AS viol, count(DISTINCT driver_id) AS active_drivers
  FROM {TL} WHERE contractor_id IS NOT NULL GROUP BY contractor_id
  ORDER BY trip_count DESC, contractor_id ASC LIMIT 10
)
SELECT a.contractor_id, coalesce(o.name, 'Contractor') AS contractor_name, a.trip_count, a.avg_volume,
       CAST(a.viol AS DOUBLE) / a.trip_count AS violation_rate, a.active_drivers,
       a.trip_count / 10.0 AS utilization
FROM a LEFT JOIN organizations o ON o.id = a.contractor_id
"""

DRIVER_PERFORMANCE_SQL = """
WITH a AS (
  SELECT driver_id, count(*) AS trip_count, {VOL_AVG} AS avg_volume,
         count(*) FILTER (WHERE {VIOL}) AS viol,
         CAST(sum({DUR_US}) AS DOUBLE) / count(*) / 60000000.0 AS avg_duration_minutes
  FROM {TL} WHERE driver_id IS NOT NULL GROUP BY driver_id
  ORDER BY trip_count DESC, driver_id ASC LIMIT 10
)
SELECT a.driver_id, coalesce(d.full_name, 'Driver') AS driver_name, a.trip_count, a.avg_volume,
       CAST(a.viol AS DOUBLE) / a.trip_count AS violation_rate, a.avg_duration_minutes
FROM a LEFT JOIN drivers d ON d.id = a.driver_id
"""

VEHICLE_PERFORMANCE_SQL = f"""
WITH f AS (SELECT t.*, v.body_volume_m3 AS cap FROM {{TL}} t LEFT JOIN vehicles v ON v.id = t.vehicle_id
           WHERE t.vehicle_id IS NOT NULL),
a AS (
  SELECT vehicle_id, count(*) AS trip_count, {_FILL} AS avg_fill_rate,
         count(*) FILTER (WHERE {{VIOL}}) AS viol
  FROM f GROUP BY vehicle_id ORDER BY trip_count DESC, vehicle_id ASC LIMIT 10
)
SELECT a.vehicle_id, coalesce(v.plate_number, 'Vehicle') AS plate_number, a.trip_count, a.avg_fill_rate,
       CAST(a.viol AS DOUBLE) / a.trip_count AS violation_rate,
       greatest({{HOURS}} - 1.5 * a.trip_count, 0.0) AS idle_hours
FROM a LEFT JOIN vehicles v ON v.id = a.vehicle_id
"""

DRIVER_KPIS_SQL = """
WITH a AS (
  SELECT driver_id, contractor_id, count(*) AS trip_count, {VOL_AVG} AS avg_volume,
         count(*) FILTER (WHERE {VIOL}) AS viol,
         CAST(sum({DUR_US}) AS DOUBLE) / count(*) / 60000000.0 AS avg_duration_minutes,
         max(entry_at) AS last_trip_at
  FROM {TL} WHERE driver_id IS NOT NULL {ENTITY} GROUP BY driver_id, contractor_id
)
SELECT a.driver_id, a.contractor_id, coalesce(d.full_name, 'Driver') AS driver_name,
       o.name AS contractor_name, a.trip_count, a.avg_volume,
       CAST(a.viol AS DOUBLE) / a.trip_count AS violation_rate, a.avg_duration_minutes, a.last_trip_at
FROM a LEFT JOIN drivers d ON d.id = a.driver_id LEFT JOIN organizations o ON o.id = a.contractor_id
"""

VEHICLE_KPIS_SQL = f"""
WITH f AS (SELECT t.*, v.body_volume_m3 AS cap
           FROM (SELECT * FROM {{TL}} WHERE vehicle_id IS NOT NULL {{CONTRACTOR_FILTER}}) t
           LEFT JOIN vehicles v ON v.id = t.vehicle_id),
a AS (
  SELECT vehicle_id, contractor_id, count(*) AS trip_count, {_FILL} AS avg_fill_rate,
         count(*) FILTER (WHERE {{VIOL}}) AS viol, max(entry_at) AS last_trip_at
  FROM f GROUP BY vehicle_id, contractor_id
)
SELECT a.vehicle_id, a.contractor_id, coalesce(v.plate_number, 'Vehicle') AS plate_number,
       o.name AS contractor_name, a.trip_count, a.avg_fill_rate,
       CAST(a.viol AS DOUBLE) / a.trip_count AS violation_rate,
       greatest((epoch_us({{TO}}) - epoch_us(a.last_trip_at)) / 3600000000.0, 0.0) AS idle_hours,
       a.last_trip_at
FROM a LEFT JOIN vehicles v ON v.id = a.vehicle_id LEFT JOIN organizations o ON o.id = a.contractor_id
"""

AREA_KPIS_SQL = """
WITH daily AS (
  SELECT date_trunc('day', tr.entry_at) AS bucket, tk.cleaning_area_id, tk.contractor_id,
         tk.created_by_org_id, count(*) AS total_trips,
         CAST(coalesce(sum(CAST(round(tr.detected_volume_entry * 1000000.0) AS BIGINT)), 0) AS DOUBLE)
           / 1000000.0 AS total_volume_m3,
         count(*) FILTER (WHERE tr.status IS NOT NULL AND tr.status <> 'OK') AS violation_count,
         count(DISTINCT tr.driver_id) AS active_drivers, count(DISTINCT tr.vehicle_id) AS active_vehicles,
         min(tr.entry_at) AS first_entry_at, max(coalesce(tr.exit_at, tr.entry_at)) AS last_exit_at
  FROM trips tr JOIN tickets tk ON tr.ticket_id = tk.id
  GROUP BY ALL
),
a AS (
  SELECT cleaning_area_id, CAST(sum(total_trips) AS BIGINT) AS trip_count,
         CAST(sum(CAST(round(total_volume_m3 * 1000000.0) AS BIGINT)) AS DOUBLE) / 1000000.0
           AS total_volume_m3,
         CAST(sum(violation_count) AS BIGINT) AS violation_count,
         CAST(sum(active_drivers) AS BIGINT) AS active_drivers,
         CAST(sum(active_vehicles) AS BIGINT) AS active_vehicles,
         min(first_entry_at) AS first_at, max(last_exit_at) AS last_trip_at
  FROM daily WHERE bucket BETWEEN {FROM} AND {TO} AND ({SCOPE})
  GROUP BY cleaning_area_id
)
SELECT a.cleaning_area_id,
       CASE WHEN c.id IS NULL THEN NULL WHEN c.name IS NULL OR c.name = '' THEN 'Cleaning area'
            ELSE c.name END AS name,
       c.description, a.trip_count, a.total_volume_m3, a.violation_count, a.active_drivers,
       a.active_vehicles,
       CASE WHEN a.trip_count > 1 AND epoch_us(a.last_trip_at) - epoch_us(a.first_at) > 0
            THEN (epoch_us(a.last_trip_at) - epoch_us(a.first_at)) / 3600000000.0 / a.trip_count
            ELSE 0.0 END AS avg_interval_hours,
       greatest((epoch_us({TO}) - epoch_us(a.last_trip_at)) / 3600000000.0, 0.0) AS idle_hours,
       a.last_trip_at, c.geometry AS geometry_geojson
FROM a LEFT JOIN cleaning_areas c ON c.id = a.cleaning_area_id
"""
