"""Camera and disposal-site telemetry.

Counts here are site-wide: scope only decides which cameras a caller sees,
while the event and error counts of a visible camera include every
organization's traffic.  Each per-camera count is aggregated on its own
(one row per camera) before it is joined to the camera dimension, so the
event logs are never joined row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plowline.functions.measures import (
    MICROS_PER_MINUTE, count_when, is_sensor_error, is_violation, label, ratio, volume_sum,
)
from plowline.functions.time import TimeRange
from plowline.operators.dashboard import distinct_events_per_camera, visible_cameras
from plowline.plans.scope import Scope
from plowline.sources.tables import Tables


def camera_load(tables: Tables, scope: Scope, rng: TimeRange) -> DataFrame:
    """Per visible camera: distinct plate reads and load measurements, sensor-error trips, error rate."""
    cams = visible_cameras(tables, scope, rng).select("id", "name", "polygon_id")
    lpr = distinct_events_per_camera(tables.in_range("lpr_events", "detected_at", rng), None, "lpr_events")
    vol = distinct_events_per_camera(tables.in_range("volume_events", "detected_at", rng), None,
                                     "volume_events")
    errors = (tables.in_range("trips", "entry_at", rng).where(is_sensor_error("status"))
              .groupBy(F.col("camera_id").alias("err_camera"))
              .agg(F.count(F.lit(1)).alias("error_events")))
    sites = tables["polygons"].select(F.col("id").alias("site_id"), F.col("name").alias("polygon_name"))
    zero = F.lit(0).cast("long")
    joined = (cams.join(lpr, cams["id"] == lpr["lpr_events_camera"], "left")
              .join(vol, cams["id"] == vol["volume_events_camera"], "left")
              .join(errors, cams["id"] == errors["err_camera"], "left")
              .join(sites, cams["polygon_id"] == sites["site_id"], "left"))
    out = joined.select(
        F.col("id").alias("camera_id"), label("name", "Camera").alias("camera_name"), "polygon_id",
        "polygon_name", F.coalesce("lpr_events", zero).alias("lpr_events"),
        F.coalesce("volume_events", zero).alias("volume_events"),
        F.coalesce("error_events", zero).alias("error_events"))
    return out.withColumn("error_rate", ratio(F.col("error_events"),
                                              F.col("lpr_events") + F.col("volume_events")))


def polygon_load(tables: Tables, rng: TimeRange) -> DataFrame:
    """Every disposal site with trips, volume and violations in range (0 when none); unscoped."""
    per = (tables.in_range("trips", "entry_at", rng).where(F.col("polygon_id").isNotNull())
           .groupBy(F.col("polygon_id").alias("p_id"))
           .agg(F.count(F.lit(1)).alias("trip_count"), volume_sum().alias("volume_m3"),
                count_when(is_violation("status")).alias("error_events")))
    sites = tables["polygons"].select("id", "name")
    zero = F.lit(0).cast("long")
    return sites.join(per, sites["id"] == per["p_id"], "left").select(
        F.col("id").alias("polygon_id"), F.col("name").alias("polygon_name"),
        F.coalesce("trip_count", zero).alias("trip_count"),
        F.coalesce("volume_m3", F.lit(0.0)).alias("volume_m3"),
        F.coalesce("error_events", zero).alias("error_events"))


def technical_summary(tables: Tables, scope: Scope, rng: TimeRange) -> DataFrame:
    """One row: total events, error rate and events per hour over camera load, plus the last event.

    The last event is the latest ``detected_at`` in range across both logs,
    unscoped, NULL if none.
    """
    load = camera_load(tables, scope, rng).agg(
        F.coalesce(F.sum(F.col("lpr_events") + F.col("volume_events")), F.lit(0)).cast("long")
        .alias("total_events"),
        F.coalesce(F.sum("error_events"), F.lit(0)).cast("long").alias("_errors"),
        F.lit(None).cast("timestamp").alias("last_event_at"),
    )
    last = (tables.in_range("lpr_events", "detected_at", rng).select("detected_at")
            .unionByName(tables.in_range("volume_events", "detected_at", rng).select("detected_at"))
            .agg(F.lit(None).cast("long").alias("total_events"),
                 F.lit(None).cast("long").alias("_errors"),
                 F.max("detected_at").alias("last_event_at")))
    both = load.unionByName(last).agg(
        F.max("total_events").alias("total_events"), F.max("_errors").alias("_errors"),
        F.max("last_event_at").alias("last_event_at"))
    hours = F.lit(rng.hours)
    return both.select(
        "total_events", ratio(F.col("_errors"), F.col("total_events")).alias("error_rate"),
        ratio(F.col("total_events"), hours).alias("event_frequency_per_hour"), "last_event_at")


def camera_daily_health(tables: Tables) -> DataFrame:
    """Per camera and UTC day: distinct reads and measurements, sensor-error trips, error rate.

    The three daily counts are aggregated separately, then combined with a
    union and a second aggregation by (camera, day), which avoids a full outer
    join of three inputs.
    """
    def daily(events: DataFrame, name: str) -> DataFrame:
        return (events.groupBy("camera_id", F.to_date("detected_at").alias("day"))
                .agg(F.count_distinct("id").alias(name)))

    zero = F.lit(0).cast("long")
    lpr = daily(tables["lpr_events"], "lpr_events").select(
        "camera_id", "day", "lpr_events", zero.alias("volume_events"), zero.alias("error_trips"))
    vol = daily(tables["volume_events"], "volume_events").select(
        "camera_id", "day", zero.alias("lpr_events"), "volume_events", zero.alias("error_trips"))
    err = (tables["trips"].where(is_sensor_error("status") & F.col("camera_id").isNotNull())
           .groupBy("camera_id", F.to_date("entry_at").alias("day"))
           .agg(F.count(F.lit(1)).alias("error_trips"))
           .select("camera_id", "day", zero.alias("lpr_events"), zero.alias("volume_events"),
                   "error_trips"))
    per = lpr.unionByName(vol).unionByName(err).groupBy("camera_id", "day").agg(
        F.sum("lpr_events").cast("long").alias("lpr_events"),
        F.sum("volume_events").cast("long").alias("volume_events"),
        F.sum("error_trips").cast("long").alias("error_trips"))
    known = tables["cameras"].select(F.col("id").alias("cam_id"))
    per = per.join(known, per["camera_id"] == known["cam_id"], "left_semi")
    return per.withColumn("error_rate", ratio(F.col("error_trips"),
                                              F.col("lpr_events") + F.col("volume_events")))


def camera_outage_gaps(tables: Tables, gap_minutes: float = 60.0) -> DataFrame:
    """Silent periods of each camera: consecutive distinct read times more than ``gap_minutes`` apart.

    A busy camera holds a large share of all reads, so its reads are not
    ordered in one task.  Consecutive pairs are found in two parts:

    * inside each (camera, UTC day): ``lag`` over a window partitioned by
      camera and day;
    * across days: each day's first read is paired with the last read of the
      camera's previous day with reads, from a small per-day summary.
    """
    times = (tables["lpr_events"].select("camera_id", "detected_at").distinct()
             .withColumn("_day", F.to_date("detected_at")))
    within = times.withColumn(
        "gap_start", F.lag("detected_at").over(Window.partitionBy("camera_id", "_day").orderBy("detected_at"))
    ).select("camera_id", "gap_start", F.col("detected_at").alias("gap_end"))
    days = times.groupBy("camera_id", "_day").agg(F.min("detected_at").alias("_first"),
                                                  F.max("detected_at").alias("_last"))
    across = days.select(
        "camera_id",
        F.lag("_last").over(Window.partitionBy("camera_id").orderBy("_day")).alias("gap_start"),
        F.col("_first").alias("gap_end"))
    pairs = within.unionByName(across).where(F.col("gap_start").isNotNull())
    minutes = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(MICROS_PER_MINUTE)
    return (pairs.select("camera_id", "gap_start", "gap_end", minutes.alias("gap_minutes_observed"))
            .where(F.col("gap_minutes_observed") > F.lit(float(gap_minutes))))


def polygon_daily_capacity(tables: Tables) -> DataFrame:
    """Per disposal site and UTC entry day: trips and hauled volume against the site's daily capacity.

    ``utilization`` is volume over capacity (0 when the capacity is 0) and
    ``over_capacity`` flags days above 1.  Trips are aggregated per site and
    day first; the site dimension is joined to that small result.
    """
    per = (tables["trips"].where(F.col("polygon_id").isNotNull())
           .groupBy("polygon_id", F.to_date("entry_at").alias("day"))
           .agg(F.count(F.lit(1)).alias("trips"), volume_sum().alias("volume_m3")))
    sites = tables["polygons"].select(F.col("id").alias("site_id"), "daily_capacity_m3")
    joined = per.join(sites, per["polygon_id"] == sites["site_id"], "inner")
    utilization = ratio(F.col("volume_m3"), F.col("daily_capacity_m3"))
    return joined.select("polygon_id", "day", "trips", "volume_m3", "daily_capacity_m3",
                         utilization.alias("utilization"), (utilization > 1).alias("over_capacity"))


# Reference SQL (DuckDB) stating what each report returns; tests compare the reports with it.

CAMERA_LOAD_SQL = """
WITH cams AS (
  SELECT c.* FROM cameras c
  WHERE '{SCOPE_TYPE}' IN ('CITY', 'TECHNICAL')
     OR c.id IN (SELECT camera_id FROM {TI} WHERE camera_id IS NOT NULL)
),
l AS (SELECT camera_id, count(DISTINCT id) AS n FROM lpr_events
      WHERE detected_at BETWEEN {FROM} AND {TO} GROUP BY camera_id),
v AS (SELECT camera_id, count(DISTINCT id) AS n FROM volume_events
      WHERE detected_at BETWEEN {FROM} AND {TO} GROUP BY camera_id),
e AS (SELECT camera_id, count(*) AS n FROM trips
      WHERE entry_at BETWEEN {FROM} AND {TO}
        AND status IN ('NO_LPR_EVENT', 'NO_VOLUME_EVENT', 'CAMERA_ERROR', 'MISMATCH_PLATE')
      GROUP BY camera_id)
SELECT cams.id AS camera_id, coalesce(cams.name, 'Camera') AS camera_name, cams.polygon_id,
       p.name AS polygon_name, coalesce(l.n, 0) AS lpr_events, coalesce(v.n, 0) AS volume_events,
       coalesce(e.n, 0) AS error_events,
       CASE WHEN coalesce(l.n, 0) + coalesce(v.n, 0) > 0
            THEN CAST(coalesce(e.n, 0) AS DOUBLE) / (coalesce(l.n, 0) + coalesce(v.n, 0)) ELSE 0.0 END
         AS error_rate
FROM cams LEFT JOIN l ON l.camera_id = cams.id LEFT JOIN v ON v.camera_id = cams.id
LEFT JOIN e ON e.camera_id = cams.id LEFT JOIN polygons p ON p.id = cams.polygon_id
"""

POLYGON_LOAD_SQL = """
SELECT p.id AS polygon_id, p.name AS polygon_name, count(t.id) AS trip_count,
       CAST(coalesce(sum(CAST(round(t.detected_volume_entry * 1000000.0) AS BIGINT)), 0) AS DOUBLE)
         / 1000000.0 AS volume_m3,
       count(t.id) FILTER (WHERE t.status IS NOT NULL AND t.status <> 'OK') AS error_events
FROM polygons p LEFT JOIN trips t ON t.polygon_id = p.id AND t.entry_at BETWEEN {FROM} AND {TO}
GROUP BY p.id, p.name
"""

TECHNICAL_SUMMARY_SQL = """
WITH load AS ({CAMERA_LOAD}),
tot AS (SELECT CAST(coalesce(sum(lpr_events + volume_events), 0) AS BIGINT) AS total_events,
               CAST(coalesce(sum(error_events), 0) AS BIGINT) AS errors FROM load),
ev AS (SELECT detected_at FROM lpr_events UNION ALL SELECT detected_at FROM volume_events)
SELECT total_events,
       CASE WHEN total_events > 0 THEN CAST(errors AS DOUBLE) / total_events ELSE 0.0 END AS error_rate,
       CASE WHEN {HOURS} > 0 THEN total_events / {HOURS} ELSE 0.0 END AS event_frequency_per_hour,
       (SELECT max(detected_at) FROM ev WHERE detected_at BETWEEN {FROM} AND {TO}) AS last_event_at
FROM tot
""".replace("{CAMERA_LOAD}", CAMERA_LOAD_SQL)

CAMERA_DAILY_HEALTH_SQL = """
WITH l AS (SELECT camera_id, CAST(detected_at AS DATE) AS day, count(DISTINCT id) AS n
           FROM lpr_events GROUP BY ALL),
v AS (SELECT camera_id, CAST(detected_at AS DATE) AS day, count(DISTINCT id) AS n
      FROM volume_events GROUP BY ALL),
e AS (SELECT camera_id, CAST(entry_at AS DATE) AS day, count(*) AS n FROM trips
      WHERE status IN ('NO_LPR_EVENT', 'NO_VOLUME_EVENT', 'CAMERA_ERROR', 'MISMATCH_PLATE')
        AND camera_id IS NOT NULL GROUP BY ALL),
k AS (SELECT camera_id, day FROM l UNION SELECT camera_id, day FROM v UNION SELECT camera_id, day FROM e)
SELECT k.camera_id, k.day, coalesce(l.n, 0) AS lpr_events, coalesce(v.n, 0) AS volume_events,
       coalesce(e.n, 0) AS error_trips,
       CASE WHEN coalesce(l.n, 0) + coalesce(v.n, 0) > 0
            THEN CAST(coalesce(e.n, 0) AS DOUBLE) / (coalesce(l.n, 0) + coalesce(v.n, 0)) ELSE 0.0 END
         AS error_rate
FROM k LEFT JOIN l USING (camera_id, day) LEFT JOIN v USING (camera_id, day)
LEFT JOIN e USING (camera_id, day)
WHERE k.camera_id IN (SELECT id FROM cameras)
"""

CAMERA_OUTAGE_GAPS_SQL = """
WITH t AS (SELECT DISTINCT camera_id, detected_at FROM lpr_events),
g AS (SELECT camera_id, lag(detected_at) OVER (PARTITION BY camera_id ORDER BY detected_at) AS gap_start,
             detected_at AS gap_end FROM t)
SELECT camera_id, gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0 AS gap_minutes_observed
FROM g WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0 > 60.0
"""

POLYGON_DAILY_CAPACITY_SQL = """
WITH d AS (
  SELECT polygon_id, CAST(entry_at AS DATE) AS day, count(*) AS trips, {VOL_SUM} AS volume_m3
  FROM trips WHERE polygon_id IS NOT NULL GROUP BY 1, 2
)
SELECT d.polygon_id, d.day, d.trips, d.volume_m3, p.daily_capacity_m3,
       CASE WHEN p.daily_capacity_m3 > 0 THEN d.volume_m3 / p.daily_capacity_m3 ELSE 0.0 END AS utilization,
       CASE WHEN p.daily_capacity_m3 > 0 THEN d.volume_m3 / p.daily_capacity_m3 ELSE 0.0 END > 1 AS over_capacity
FROM d JOIN polygons p ON p.id = d.polygon_id
"""
