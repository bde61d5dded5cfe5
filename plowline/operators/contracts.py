"""Contract progress, watchlists, volume reconciliation and work-order progress."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plowline.functions.measures import (
    count_when, is_violation, label, last_seen, ratio, units_to_volume, volume_sum, volume_units,
)
from plowline.functions.time import as_utc
from plowline.plans.scope import Scope, scope_contracts
from plowline.sources.tables import Tables

PROGRESS_COLUMNS = (
    "contract_id", "name", "contractor_id", "contractor_name", "budget_total", "total_cost",
    "budget_progress", "minimal_volume_m3", "total_volume_m3", "volume_progress", "ui_status",
    "result", "start_at", "end_at",
)

WATCHLIST_SIZE = 5


def contract_progress(tables: Tables, scope: Scope, as_of: dt.datetime) -> DataFrame:
    """Budget and minimum-volume progress, status and outcome of every contract in scope.

    Status at ``as_of``: PLANNED before the start, EXPIRED after the end, else
    ACTIVE.  Outcome: NONE unless expired with a non-zero minimum volume, then
    SUCCESS when the hauled volume reached the minimum, else FAIL.  Usage totals
    come from the upstream ``contract_usage`` ledger, 0 when missing.
    """
    at = F.lit(as_utc(as_of))
    contracts = scope_contracts(tables["contracts"], scope)
    usage = tables["contract_usage"].select(
        F.col("contract_id").alias("u_id"), F.col("total_cost").alias("u_cost"),
        F.col("total_volume_m3").alias("u_volume"))
    orgs = tables["organizations"].select(F.col("id").alias("o_id"), F.col("name").alias("o_name"))
    joined = (contracts.join(usage, contracts["id"] == usage["u_id"], "left")
              .join(orgs, contracts["contractor_id"] == orgs["o_id"], "left"))
    cost = F.coalesce(F.col("u_cost"), F.lit(0.0))
    volume = F.coalesce(F.col("u_volume"), F.lit(0.0))
    status = (F.when(at < F.col("start_at"), F.lit("PLANNED"))
              .when(at > F.col("end_at"), F.lit("EXPIRED")).otherwise(F.lit("ACTIVE")))
    result = (F.when((status != F.lit("EXPIRED")) | (F.col("minimal_volume_m3") == 0), F.lit("NONE"))
              .when(volume >= F.col("minimal_volume_m3"), F.lit("SUCCESS")).otherwise(F.lit("FAIL")))
    return joined.select(
        F.col("id").alias("contract_id"), "name", "contractor_id",
        label("o_name", "Contractor").alias("contractor_name"), "budget_total",
        cost.alias("total_cost"), ratio(cost, F.col("budget_total")).alias("budget_progress"),
        "minimal_volume_m3", volume.alias("total_volume_m3"),
        ratio(volume, F.col("minimal_volume_m3")).alias("volume_progress"),
        status.alias("ui_status"), result.alias("result"), "start_at", "end_at",
    )


def contract_watchlists(tables: Tables, scope: Scope, as_of: dt.datetime,
                        k: int = WATCHLIST_SIZE) -> DataFrame:
    """Three ranked lists of ``k`` contracts: ``top_budget``, ``at_risk``, ``budget_issues``.

    top_budget: all contracts by budget progress, highest first; at_risk:
    expired and failed, lowest volume progress first; budget_issues: budget
    progress above 1, highest first.  Ties by contract id.  A contract can be
    on several lists.  Each list is a top-k, so no list sorts all contracts.
    """
    progress = contract_progress(tables, scope, as_of)
    lists = [
        ("top_budget", progress, F.desc("budget_progress")),
        ("at_risk", progress.where((F.col("ui_status") == "EXPIRED") & (F.col("result") == "FAIL")),
         F.asc("volume_progress")),
        ("budget_issues", progress.where(F.col("budget_progress") > 1), F.desc("budget_progress")),
    ]
    out = None
    for name, rows, order in lists:
        top = rows.orderBy(order, F.asc("contract_id")).limit(k)
        ranked = top.select(
            F.lit(name).alias("list"),
            F.row_number().over(Window.partitionBy().orderBy(order, F.asc("contract_id"))).alias("rank"),
            *PROGRESS_COLUMNS)
        out = ranked if out is None else out.unionByName(ranked)
    return out


def contract_volume_reconciliation(tables: Tables) -> DataFrame:
    """Each contract's recorded volume against the volume of trips booked to it, at any date.

    Trips are first reduced to one row per ticket (map-side combined), so the
    join to tickets sees one row per work order instead of one per trip.
    """
    tickets = tables["tickets"].where(F.col("contract_id").isNotNull()).select(
        F.col("id").alias("tk_id"), F.col("contract_id").alias("tk_contract"))
    per_ticket = (tables["trips"].where(F.col("ticket_id").isNotNull()).groupBy("ticket_id")
                  .agg(F.count(F.lit(1)).alias("_n"),
                       F.sum(volume_units("detected_volume_entry")).alias("_units")))
    per = (per_ticket.join(tickets, per_ticket["ticket_id"] == tickets["tk_id"], "inner")
           .groupBy("tk_contract")
           .agg(F.sum("_n").cast("long").alias("trip_count"),
                units_to_volume(F.coalesce(F.sum("_units"), F.lit(0).cast("long"))).alias("trip_volume_m3")))
    usage = tables["contract_usage"].select(F.col("contract_id").alias("u_id"),
                                            F.col("total_volume_m3").alias("recorded_volume_m3"))
    contracts = tables["contracts"].select(F.col("id").alias("contract_id"))
    joined = (contracts.join(usage, contracts["contract_id"] == usage["u_id"], "left")
              .join(per, contracts["contract_id"] == per["tk_contract"], "left"))
    trip_volume = F.coalesce(F.col("trip_volume_m3"), F.lit(0.0))
    return joined.select(
        "contract_id", "recorded_volume_m3",
        F.coalesce(F.col("trip_count"), F.lit(0)).cast("long").alias("trip_count"),
        trip_volume.alias("trip_volume_m3"),
        (trip_volume - F.col("recorded_volume_m3")).alias("difference"))


def contract_volume_burnup(contract_daily_rows: DataFrame, tables: Tables) -> DataFrame:
    """Cumulative hauled volume per contract by day against its minimum volume."""
    return _burnup(contract_daily_rows.where(F.col("contract_id").isNotNull()), tables, ["contract_id"]).drop("contractor_id")


def contract_burnup_by_agency(contract_daily_rows: DataFrame, tables: Tables) -> DataFrame:
    """The same for each agency that issued tickets of a contract, so that agencies sharing one see their own part."""
    rows = contract_daily_rows.where(F.col("contract_id").isNotNull()).drop("contractor_id")
    return _burnup(rows.withColumnRenamed("created_by_org_id", "agency_id"), tables, ["contract_id", "agency_id"])


def _burnup(rows: DataFrame, tables: Tables, keys: list[str]) -> DataFrame:
    """Day and running volume per ``keys``.

    The running sum is a window over one row per key and day, so no partition
    holds more than one contract's days.
    """
    per_day = rows.groupBy(*keys, "bucket").agg(F.sum(volume_units("total_volume_m3")).alias("_units"))
    terms = tables["contracts"].select(F.col("id").alias("c_id"), "contractor_id", "minimal_volume_m3")
    days = per_day.join(terms, per_day["contract_id"] == terms["c_id"], "inner")
    running = F.sum("_units").over(Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0))
    return days.select(
        *keys, "bucket", "contractor_id", units_to_volume(F.col("_units")).alias("day_volume_m3"),
        units_to_volume(running).alias("cumulative_volume_m3"), "minimal_volume_m3",
    ).withColumn("volume_progress", ratio(F.col("cumulative_volume_m3"), F.col("minimal_volume_m3"))).drop("minimal_volume_m3")


def ticket_progress(tables: Tables) -> DataFrame:
    """Per work order, tickets without trips included: trips, open trips, volume, violations, times.

    Trips are aggregated per ticket first and then joined to tickets, so the
    join sees one row per ticket on each side.
    """
    per = tables["trips"].where(F.col("ticket_id").isNotNull()).groupBy("ticket_id").agg(
        F.count(F.lit(1)).alias("trip_count"),
        count_when(F.col("exit_at").isNull()).alias("open_trips"),
        volume_sum().alias("volume_m3"),
        count_when(is_violation("status")).alias("violation_count"),
        F.min("entry_at").alias("first_entry_at"),
        F.max(last_seen()).alias("last_exit_at"),
    )
    tickets = tables["tickets"].select(F.col("id").alias("tk_id"), "status")
    joined = tickets.join(per, tickets["tk_id"] == per["ticket_id"], "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        F.col("tk_id").alias("ticket_id"), "status",
        F.coalesce("trip_count", zero).alias("trip_count"),
        F.coalesce("open_trips", zero).alias("open_trips"),
        F.coalesce("volume_m3", F.lit(0.0)).alias("volume_m3"),
        F.coalesce("violation_count", zero).alias("violation_count"),
        "first_entry_at", "last_exit_at")


# Reference SQL (DuckDB) stating what each report returns; tests compare the reports with it.

CONTRACT_PROGRESS_SQL = """
WITH c AS (
  SELECT c.*, coalesce(u.total_cost, 0.0) AS cost, coalesce(u.total_volume_m3, 0.0) AS vol,
         CASE WHEN {AS_OF} < c.start_at THEN 'PLANNED' WHEN {AS_OF} > c.end_at THEN 'EXPIRED'
              ELSE 'ACTIVE' END AS st, o.name AS o_name
  FROM contracts c LEFT JOIN contract_usage u ON u.contract_id = c.id
  LEFT JOIN organizations o ON o.id = c.contractor_id
  WHERE ({CONTRACT_SCOPE})
)
SELECT id AS contract_id, name, contractor_id, coalesce(o_name, 'Contractor') AS contractor_name,
       budget_total, cost AS total_cost,
       CASE WHEN budget_total > 0 THEN cost / budget_total ELSE 0.0 END AS budget_progress,
       minimal_volume_m3, vol AS total_volume_m3,
       CASE WHEN minimal_volume_m3 > 0 THEN vol / minimal_volume_m3 ELSE 0.0 END AS volume_progress,
       st AS ui_status,
       CASE WHEN st <> 'EXPIRED' OR minimal_volume_m3 = 0 THEN 'NONE'
            WHEN vol >= minimal_volume_m3 THEN 'SUCCESS' ELSE 'FAIL' END AS result,
       start_at, end_at
FROM c
"""

CONTRACT_WATCHLISTS_SQL = """
WITH p AS ({PROGRESS}),
l AS (
  SELECT 'top_budget' AS list, CAST(row_number() OVER (ORDER BY budget_progress DESC, contract_id) AS INTEGER)
         AS rank, * FROM p
  UNION ALL
  SELECT 'at_risk', CAST(row_number() OVER (ORDER BY volume_progress ASC, contract_id) AS INTEGER), *
  FROM p WHERE ui_status = 'EXPIRED' AND result = 'FAIL'
  UNION ALL
  SELECT 'budget_issues', CAST(row_number() OVER (ORDER BY budget_progress DESC, contract_id) AS INTEGER), *
  FROM p WHERE budget_progress > 1
)
SELECT * FROM l WHERE rank <= 5
""".replace("{PROGRESS}", CONTRACT_PROGRESS_SQL)

CONTRACT_VOLUME_RECONCILIATION_SQL = """
WITH t AS (
  SELECT tk.contract_id, count(*) AS trip_count, {VOL_SUM} AS trip_volume_m3
  FROM trips tr JOIN tickets tk ON tk.id = tr.ticket_id
  WHERE tk.contract_id IS NOT NULL GROUP BY tk.contract_id
)
SELECT c.id AS contract_id, u.total_volume_m3 AS recorded_volume_m3,
       coalesce(t.trip_count, 0) AS trip_count, coalesce(t.trip_volume_m3, 0.0) AS trip_volume_m3,
       coalesce(t.trip_volume_m3, 0.0) - u.total_volume_m3 AS difference
FROM contracts c LEFT JOIN contract_usage u ON u.contract_id = c.id
LEFT JOIN t ON t.contract_id = c.id
"""

CONTRACT_VOLUME_BURNUP_SQL = """
WITH d AS (
  SELECT tk.contract_id, date_trunc('day', tr.entry_at) AS bucket,
         coalesce(sum(CAST(round(tr.detected_volume_entry * 1000000.0) AS BIGINT)), 0) AS units
  FROM trips tr JOIN tickets tk ON tk.id = tr.ticket_id
  WHERE tk.contract_id IS NOT NULL GROUP BY ALL
),
r AS (
  SELECT d.contract_id, d.bucket, d.units,
         sum(d.units) OVER (PARTITION BY d.contract_id ORDER BY d.bucket) AS cum_units, c.minimal_volume_m3
  FROM d JOIN contracts c ON c.id = d.contract_id
)
SELECT contract_id, bucket, CAST(units AS DOUBLE) / 1000000.0 AS day_volume_m3,
       CAST(cum_units AS DOUBLE) / 1000000.0 AS cumulative_volume_m3,
       CASE WHEN minimal_volume_m3 > 0 THEN (CAST(cum_units AS DOUBLE) / 1000000.0) / minimal_volume_m3
            ELSE 0.0 END AS volume_progress
FROM r
"""

CONTRACT_BURNUP_BY_AGENCY_SQL = """
WITH d AS (
  SELECT tk.contract_id, tk.created_by_org_id AS agency_id, date_trunc('day', tr.entry_at) AS bucket,
         coalesce(sum(CAST(round(tr.detected_volume_entry * 1000000.0) AS BIGINT)), 0) AS units
  FROM trips tr JOIN tickets tk ON tk.id = tr.ticket_id
  WHERE tk.contract_id IS NOT NULL GROUP BY ALL
),
r AS (
  SELECT d.*, c.contractor_id, c.minimal_volume_m3,
         sum(d.units) OVER (PARTITION BY d.contract_id, d.agency_id ORDER BY d.bucket) AS cum_units
  FROM d JOIN contracts c ON c.id = d.contract_id
)
SELECT contract_id, agency_id, bucket, contractor_id, CAST(units AS DOUBLE) / 1000000.0 AS day_volume_m3,
       CAST(cum_units AS DOUBLE) / 1000000.0 AS cumulative_volume_m3,
       CASE WHEN minimal_volume_m3 > 0 THEN (CAST(cum_units AS DOUBLE) / 1000000.0) / minimal_volume_m3
            ELSE 0.0 END AS volume_progress
FROM r
"""

TICKET_PROGRESS_SQL = """
SELECT tk.id AS ticket_id, tk.status, count(tr.id) AS trip_count,
       count(tr.id) FILTER (WHERE tr.exit_at IS NULL) AS open_trips,
       CAST(coalesce(sum(CAST(round(tr.detected_volume_entry * 1000000.0) AS BIGINT)), 0) AS DOUBLE)
         / 1000000.0 AS volume_m3,
       count(tr.id) FILTER (WHERE tr.status IS NOT NULL AND tr.status <> 'OK') AS violation_count,
       min(tr.entry_at) AS first_entry_at, max(coalesce(tr.exit_at, tr.entry_at)) AS last_exit_at
FROM tickets tk LEFT JOIN trips tr ON tr.ticket_id = tk.id
GROUP BY tk.id, tk.status
"""
