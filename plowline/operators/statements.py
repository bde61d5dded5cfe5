"""Statements that agencies and contractors are billed and checked by."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plowline.functions.measures import count_when, is_violation, units_to_volume, volume_units
from plowline.functions.ranking import percentile_disc
from plowline.plans.facts import join_tickets
from plowline.sources.tables import Tables


def haulage_statement(tables: Tables) -> DataFrame:
    """Trips, volume, violations and trucks by agency, contractor and month, with every subtotal.

    The ``*_total`` columns tell a subtotal over a key from a key that is NULL.
    Trips are summed per key and truck first, so only those sums are repeated
    for the eight levels, and trucks are counted exactly at each.
    """
    month = F.to_date(F.date_trunc("month", "entry_at"))
    keys = {"agency_id": F.col("created_by_org_id"), "contractor_id": F.col("contractor_id"), "month": month}
    per_truck = join_tickets(tables["trips"], tables["tickets"], "left").groupBy(
        *[key.alias(name) for name, key in keys.items()], "vehicle_id"
    ).agg(F.count(F.lit(1)).alias("trips"), F.sum(volume_units("detected_volume_entry")).alias("units"),
          count_when(is_violation("status")).alias("violations"))
    levels = per_truck.cube(*keys).agg(
        *[(F.grouping(name) == 1).alias(f"{name.removesuffix('_id')}_total") for name in keys],
        F.sum("trips").alias("trips"),
        units_to_volume(F.coalesce(F.sum("units"), F.lit(0))).alias("volume_m3"),
        F.sum("violations").alias("violations"), F.count_distinct("vehicle_id").alias("vehicles"))
    # Without trips there is no grand total either.
    return levels.where(F.col("trips").isNotNull())


def volume_sensor_drift(tables: Tables) -> DataFrame:
    """Per camera and week, the median of its measured loads relative to the same trucks' usual loads.

    A truck's usual load is the median of all its loads; medians are values that
    occur.  A camera that measures like the others stays near 1.
    """
    volume = F.col("detected_volume_entry")
    taken = tables["trips"].where(
        F.col("camera_id").isNotNull() & F.col("vehicle_id").isNotNull() & (volume > 0) & (volume < float("inf"))
    ).select("camera_id", "vehicle_id", F.to_date(F.date_trunc("week", "entry_at")).alias("week"), volume.alias("load"))
    usual = percentile_disc(taken, ["vehicle_id"], "load", 0.5, bucket_width=0.25).select(
        F.col("vehicle_id").alias("truck"), F.col("load").alias("usual_load"))
    ratios = taken.join(usual, F.col("vehicle_id") == F.col("truck")).select(
        "camera_id", "week", "vehicle_id", (F.col("load") / F.col("usual_load")).alias("median_ratio"))
    medians = percentile_disc(ratios, ["camera_id", "week"], "median_ratio", 0.5, bucket_width=0.01)
    trucks = ratios.groupBy("camera_id", "week").agg(F.count_distinct("vehicle_id").alias("vehicles"))
    return medians.join(trucks, ["camera_id", "week"]).select(
        "camera_id", "week", F.col("n").alias("trips"), "vehicles", "median_ratio")


def trip_faults(tables: Tables) -> DataFrame:
    """All trips with ``reasons``, why each should not be billed yet, in alphabetical order (empty for a clean trip).

    An exit before the entry, a negative volume, no existing ticket, or more
    than the truck can carry.  What is unknown gives no reason.
    """
    tickets = tables["tickets"].select(F.col("id").alias("known_ticket")).distinct()
    trucks = tables["vehicles"].groupBy(F.col("id").alias("truck")).agg(F.max("body_volume_m3").alias("capacity"))
    volume = F.col("detected_volume_entry")
    reasons = {
        "EXIT_BEFORE_ENTRY": F.col("exit_at") < F.col("entry_at"),
        "NEGATIVE_VOLUME": volume < 0,
        "NO_TICKET": F.col("known_ticket").isNull(),
        "OVER_CAPACITY": (F.col("capacity") > 0) & (volume > F.col("capacity")),
    }
    trips = tables["trips"]
    joined = (trips.join(tickets, F.col("ticket_id") == F.col("known_ticket"), "left")
              .join(trucks, F.col("vehicle_id") == F.col("truck"), "left"))
    return joined.select(
        *trips.columns, F.array_compact(F.array(*[F.when(holds, F.lit(name)) for name, holds in reasons.items()])).alias("reasons"))


# Reference SQL (DuckDB) stating what each report returns; tests compare the reports with it.

HAULAGE_STATEMENT_SQL = """
SELECT agency_id, contractor_id, month, grouping(agency_id) = 1 AS agency_total,
       grouping(contractor_id) = 1 AS contractor_total, grouping(month) = 1 AS month_total, count(*) AS trips,
       CAST(coalesce(sum(CAST(round(volume * 1000000.0) AS BIGINT)), 0) AS DOUBLE) / 1000000.0 AS volume_m3,
       count(*) FILTER (WHERE status IS NOT NULL AND status <> 'OK') AS violations,
       count(DISTINCT vehicle_id) AS vehicles
FROM (SELECT tk.created_by_org_id AS agency_id, tk.contractor_id, CAST(date_trunc('month', tr.entry_at) AS DATE) AS month,
             tr.detected_volume_entry AS volume, tr.status, tr.vehicle_id
      FROM trips tr LEFT JOIN tickets tk ON tk.id = tr.ticket_id)
GROUP BY CUBE (agency_id, contractor_id, month)
"""

VOLUME_SENSOR_DRIFT_SQL = """
WITH t AS (SELECT camera_id, vehicle_id, CAST(date_trunc('week', entry_at) AS DATE) AS week, detected_volume_entry AS v
           FROM trips WHERE camera_id IS NOT NULL AND vehicle_id IS NOT NULL AND detected_volume_entry > 0
             AND isfinite(detected_volume_entry)),
u AS (SELECT vehicle_id, v AS usual FROM (
        SELECT vehicle_id, v, row_number() OVER (PARTITION BY vehicle_id ORDER BY v) AS r,
               count(*) OVER (PARTITION BY vehicle_id) AS n FROM t) WHERE r = (n + 1) // 2),
q AS (SELECT camera_id, week, t.vehicle_id, v / usual AS ratio FROM t JOIN u ON u.vehicle_id = t.vehicle_id),
o AS (SELECT *, row_number() OVER (PARTITION BY camera_id, week ORDER BY ratio) AS r,
             count(*) OVER (PARTITION BY camera_id, week) AS n FROM q)
SELECT camera_id, week, count(*) AS trips, count(DISTINCT vehicle_id) AS vehicles,
       max(CASE WHEN r = (n + 1) // 2 THEN ratio END) AS median_ratio
FROM o GROUP BY camera_id, week
"""

TRIPS_QUARANTINE_SQL = """
SELECT trip_id, reasons FROM (
  SELECT tr.id AS trip_id, [x FOR x IN [
    CASE WHEN tr.exit_at < tr.entry_at THEN 'EXIT_BEFORE_ENTRY' END,
    CASE WHEN tr.detected_volume_entry < 0 THEN 'NEGATIVE_VOLUME' END,
    CASE WHEN tr.ticket_id IS NULL OR tr.ticket_id NOT IN (SELECT id FROM tickets) THEN 'NO_TICKET' END,
    CASE WHEN v.capacity > 0 AND tr.detected_volume_entry > v.capacity THEN 'OVER_CAPACITY' END
  ] IF x IS NOT NULL] AS reasons
  FROM trips tr LEFT JOIN (SELECT id, max(body_volume_m3) AS capacity FROM vehicles GROUP BY id) v ON v.id = tr.vehicle_id
) WHERE len(reasons) > 0
"""
