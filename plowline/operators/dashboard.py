"""Dashboard headline counts, area heat, contractor split and map layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plowline.functions.measures import count_when, is_violation, label, volume_sum
from plowline.functions.ranking import with_max_ratio, with_share
from plowline.functions.time import TimeRange
from plowline.plans.facts import trip_fact
from plowline.plans.scope import Scope, active_children, scope_tickets, validate
from plowline.sources.tables import Tables


def dashboard_stats(tables: Tables, scope: Scope, rng: TimeRange) -> DataFrame:
    """One row: open trips at any date, completed trips and violations in range, tickets in work.

    Trips are scoped but open trips are counted at any date (an open trip from
    last month is still active).  Open trips and in-range trips are read as two
    filtered inputs, so only they - not all history - meet the ticket join.
    Tickets count under the ticket scope rule with status IN_PROGRESS or
    COMPLETED, at any date.  The partial counts are combined by a union and a
    final sum, so empty input gives zeros.
    """
    zero = F.lit(0).cast("long")
    open_trips = trip_fact(tables, scope, None, None).where(F.col("exit_at").isNull()).agg(
        F.count(F.lit(1)).alias("active_trips"), zero.alias("completed_trips"),
        zero.alias("violations"), zero.alias("tickets_in_progress"))
    in_range = trip_fact(tables, scope, rng, None).agg(
        zero.alias("active_trips"),
        count_when(F.col("exit_at").isNotNull()).alias("completed_trips"),
        count_when(is_violation("status")).alias("violations"),
        zero.alias("tickets_in_progress"))
    tickets = scope_tickets(tables["tickets"], scope).where(
        F.col("status").isin("IN_PROGRESS", "COMPLETED"))
    ticket_counts = tickets.agg(zero.alias("active_trips"), zero.alias("completed_trips"),
                                zero.alias("violations"), F.count(F.lit(1)).alias("tickets_in_progress"))
    parts = open_trips.unionByName(in_range).unionByName(ticket_counts)
    return parts.agg(*[F.sum(c).cast("long").alias(c) for c in
                       ("active_trips", "completed_trips", "violations", "tickets_in_progress")])


def area_activity(tables: Tables, scope: Scope, rng: TimeRange) -> DataFrame:
    """Per ticket cleaning area: trips, open trips, any violation and heat versus the busiest area."""
    fact = trip_fact(tables, scope, rng, "inner")
    per_area = fact.groupBy("cleaning_area_id").agg(
        F.count(F.lit(1)).alias("trips"),
        count_when(F.col("exit_at").isNull()).alias("active_trips"),
        F.coalesce(F.bool_or(is_violation("status")), F.lit(False)).alias("has_violations"),
    )
    return with_max_ratio(per_area, "trips", "trip_heat")


def contractors_active(tables: Tables, scope: Scope, rng: TimeRange) -> DataFrame:
    """Per ticket contractor (NULL kept): name, trips, volume and share of trips; no limit."""
    fact = trip_fact(tables, scope, rng, "inner")
    per = fact.groupBy(F.col("contractor_id").alias("id")).agg(
        F.count(F.lit(1)).alias("count"), volume_sum().alias("volume"))
    names = tables["organizations"].select(F.col("id").alias("org_id"), F.col("name").alias("org_name"))
    labelled = per.join(names, per["id"] == names["org_id"], "left").select(
        "id", label("org_name", "Unknown").alias("name"), "count", "volume")
    return with_share(labelled, "count")


def contractors_idle(tables: Tables, scope: Scope, rng: TimeRange) -> DataFrame:
    """Active contractors in the caller's view without trips in range (zero measures).

    CITY considers every active contractor, KGU its own active children;
    other scopes get no rows.
    """
    validate(scope)
    orgs = tables["organizations"]
    if scope.type == "CITY":
        candidates = orgs.where((F.col("type") == "CONTRACTOR") & F.col("is_active")).select("id", "name")
    elif scope.type == "KGU":
        children = active_children(orgs, scope.org_id)
        candidates = orgs.join(children, orgs["id"] == children["child_id"], "left_semi").select("id", "name")
    else:
        return (orgs.where(F.lit(False))
                .select("id", "name", F.lit(0).cast("long").alias("count"),
                        F.lit(0.0).alias("volume"), F.lit(0.0).alias("share")))
    active = contractors_active(tables, scope, rng).where(F.col("id").isNotNull()).select(
        F.col("id").alias("active_id"))
    idle = candidates.join(active, candidates["id"] == active["active_id"], "left_anti")
    return idle.select("id", "name", F.lit(0).cast("long").alias("count"),
                       F.lit(0.0).alias("volume"), F.lit(0.0).alias("share"))


def map_areas(tables: Tables, scope: Scope, rng: TimeRange) -> DataFrame:
    """Map flags per cleaning area, derived from :func:`area_activity`."""
    act = area_activity(tables, scope, rng)
    return act.select(
        F.col("cleaning_area_id").alias("id"), F.lit(True).alias("has_trips"),
        (F.col("active_trips") > 0).alias("has_active_trips"), "has_violations",
        F.col("trip_heat").alias("intensity"),
    )


def map_polygons(tables: Tables, scope: Scope, rng: TimeRange) -> DataFrame:
    """Trips and volume per non-NULL disposal site with trips in range."""
    fact = trip_fact(tables, scope, rng, None).where(F.col("polygon_id").isNotNull())
    per = fact.groupBy(F.col("polygon_id").alias("id")).agg(
        F.count(F.lit(1)).alias("trip_count"), volume_sum().alias("volume_m3"))
    sites = tables["polygons"].select(F.col("id").alias("site_id"), F.col("name").alias("site_name"))
    return per.join(sites, per["id"] == sites["site_id"], "left").select(
        "id", label("site_name", "Polygon").alias("name"), "trip_count", "volume_m3")


def visible_cameras(tables: Tables, scope: Scope, rng: TimeRange) -> DataFrame:
    """Cameras a scope sees: all for CITY and TECHNICAL, else cameras on its ticketed trips in range.

    The trips are first reduced to their distinct camera ids (map-side), so
    the semi join only meets a list bounded by the camera dimension.
    """
    validate(scope)
    cams = tables["cameras"]
    if scope.type in ("CITY", "TECHNICAL"):
        return cams
    seen = (trip_fact(tables, scope, rng, "inner").where(F.col("camera_id").isNotNull())
            .select(F.col("camera_id").alias("seen_id")).distinct())
    return cams.join(seen, cams["id"] == seen["seen_id"], "left_semi")


def distinct_events_per_camera(events: DataFrame, rng: TimeRange | None, name: str) -> DataFrame:
    """Distinct event ids per camera with ``detected_at`` in range (repeated deliveries count once)."""
    rows = events if rng is None else events.where(rng.contains("detected_at"))
    return rows.groupBy(F.col("camera_id").alias(f"{name}_camera")).agg(
        F.count_distinct("id").alias(name))


def map_cameras(tables: Tables, scope: Scope, rng: TimeRange) -> DataFrame:
    """Per visible camera: plate reads and violating trips in range, over all organizations."""
    cams = visible_cameras(tables, scope, rng).select("id", "name")
    reads = distinct_events_per_camera(tables.in_range("lpr_events", "detected_at", rng), None, "events")
    errors = (tables.in_range("trips", "entry_at", rng).where(is_violation("status"))
              .groupBy(F.col("camera_id").alias("err_camera"))
              .agg(F.count(F.lit(1)).alias("error_events")))
    return (cams.join(reads, cams["id"] == reads["events_camera"], "left")
            .join(errors, cams["id"] == errors["err_camera"], "left")
            .select("id", "name", F.coalesce("events", F.lit(0)).alias("events"),
                    F.coalesce("error_events", F.lit(0)).alias("error_events")))


# Reference SQL (DuckDB) stating what each report returns; tests compare the reports with it.

DASHBOARD_STATS_SQL = """
WITH t AS (
  SELECT tr.*, tk.contractor_id, tk.created_by_org_id
  FROM trips tr LEFT JOIN tickets tk ON tr.ticket_id = tk.id WHERE ({SCOPE})
)
SELECT
  (SELECT count(*) FROM t WHERE exit_at IS NULL) AS active_trips,
  (SELECT count(*) FROM t WHERE exit_at IS NOT NULL AND entry_at BETWEEN {FROM} AND {TO}) AS completed_trips,
  (SELECT count(*) FROM t WHERE entry_at BETWEEN {FROM} AND {TO} AND {VIOL}) AS violations,
  (SELECT count(*) FROM tickets WHERE ({TICKET_SCOPE}) AND status IN ('IN_PROGRESS', 'COMPLETED'))
    AS tickets_in_progress
"""

AREA_ACTIVITY_SQL = """
WITH a AS (
  SELECT cleaning_area_id, count(*) AS trips, count(*) FILTER (WHERE exit_at IS NULL) AS active_trips,
         coalesce(bool_or({VIOL}), FALSE) AS has_violations
  FROM {TI} GROUP BY cleaning_area_id
)
SELECT cleaning_area_id, trips, active_trips, has_violations,
       CAST(trips AS DOUBLE) / max(trips) OVER () AS trip_heat
FROM a
"""

CONTRACTORS_ACTIVE_SQL = """
WITH a AS (SELECT contractor_id AS id, count(*) AS count, {VOL_SUM} AS volume FROM {TI} GROUP BY contractor_id)
SELECT a.id, coalesce(o.name, 'Unknown') AS name, a.count, a.volume,
       CAST(a.count AS DOUBLE) / sum(a.count) OVER () AS share
FROM a LEFT JOIN organizations o ON o.id = a.id
"""

CONTRACTORS_IDLE_SQL = """
WITH cand AS (
  SELECT o.id, o.name FROM organizations o
  WHERE o.type = 'CONTRACTOR' AND o.is_active
    AND ('{SCOPE_TYPE}' = 'CITY' OR ('{SCOPE_TYPE}' = 'KGU' AND o.parent_org_id = {SCOPE_ORG}))
),
act AS (SELECT DISTINCT contractor_id FROM {TI} WHERE contractor_id IS NOT NULL)
SELECT id, name, CAST(0 AS BIGINT) AS count, 0.0 AS volume, 0.0 AS share
FROM cand WHERE id NOT IN (SELECT contractor_id FROM act)
"""

MAP_AREAS_SQL = """
WITH a AS (
  SELECT cleaning_area_id, count(*) AS trips, count(*) FILTER (WHERE exit_at IS NULL) AS active_trips,
         coalesce(bool_or({VIOL}), FALSE) AS has_violations
  FROM {TI} GROUP BY cleaning_area_id
)
SELECT cleaning_area_id AS id, TRUE AS has_trips, active_trips > 0 AS has_active_trips, has_violations,
       CAST(trips AS DOUBLE) / max(trips) OVER () AS intensity
FROM a
"""

MAP_POLYGONS_SQL = """
WITH a AS (SELECT polygon_id AS id, count(*) AS trip_count, {VOL_SUM} AS volume_m3
           FROM {TL} WHERE polygon_id IS NOT NULL GROUP BY polygon_id)
SELECT a.id, coalesce(p.name, 'Polygon') AS name, a.trip_count, a.volume_m3
FROM a LEFT JOIN polygons p ON p.id = a.id
"""

MAP_CAMERAS_SQL = """
WITH cams AS (
  SELECT c.id, c.name FROM cameras c
  WHERE '{SCOPE_TYPE}' IN ('CITY', 'TECHNICAL')
     OR c.id IN (SELECT camera_id FROM {TI} WHERE camera_id IS NOT NULL)
)
SELECT cams.id, cams.name,
  (SELECT count(DISTINCT e.id) FROM lpr_events e
    WHERE e.camera_id = cams.id AND e.detected_at BETWEEN {FROM} AND {TO}) AS events,
  (SELECT count(*) FROM trips t
    WHERE t.camera_id = cams.id AND t.entry_at BETWEEN {FROM} AND {TO}
      AND t.status IS NOT NULL AND t.status <> 'OK') AS error_events
FROM cams
"""
