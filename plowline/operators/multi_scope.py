"""Reports for every organization at once.

Instead of running one scoped query per agency or contractor, each trip is
tagged with the (few) organizations whose scope can see it and the report is
aggregated once, grouped by that organization:

* an agency (KGU) sees a trip when it issued the trip's ticket, or when the
  ticket's contractor is one of its active contractor children;
* a contractor sees a trip when it is the ticket's contractor.

A trip is visible to at most three organizations, so the tagged fact is at
most three times the trips in range and is aggregated with map-side partial
aggregation like any other report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plowline.functions.measures import count_when, is_violation, label, ratio, resum_volume, volume_avg
from plowline.functions.time import TimeRange
from plowline.operators.dashboard import area_activity
from plowline.operators.rollups import TRIP_DAILY_SQL, VIOLATION_DAILY_SQL
from plowline.plans.facts import join_tickets
from plowline.plans.scope import Scope, scope_tickets, validate
from plowline.sources.tables import Tables


def _kgu_ids(orgs: DataFrame) -> DataFrame:
    return orgs.where(F.col("type") == "KGU").select(F.col("id").alias("kgu_id"))


def _contractor_parents(orgs: DataFrame) -> DataFrame:
    """Active contractors and their parent organization (``c_id, parent_kgu``)."""
    return (orgs.where((F.col("type") == "CONTRACTOR") & F.col("is_active")
                       & F.col("parent_org_id").isNotNull())
            .select(F.col("id").alias("c_id"), F.col("parent_org_id").alias("parent_kgu")))


def _tag_kgus(fact: DataFrame, orgs: DataFrame) -> DataFrame:
    """Each trip once per agency whose KGU scope sees it (column ``kgu_id``)."""
    parents = _contractor_parents(orgs)
    with_parent = fact.join(parents, fact["contractor_id"] == parents["c_id"], "left")
    seen_by = F.array_distinct(F.array("created_by_org_id", "parent_kgu"))
    tagged = with_parent.withColumn("kgu_id", F.explode(seen_by)).where(F.col("kgu_id").isNotNull())
    return tagged.join(_kgu_ids(orgs), "kgu_id", "left_semi").drop("c_id", "parent_kgu")


def _tag_callers(rows: DataFrame, orgs: DataFrame) -> DataFrame:
    """Each rollup row once for every caller whose scope keeps it: ``scope_type`` and ``org_id`` (NULL for the city)."""
    kgus = _kgu_ids(orgs)
    active_contractor = (F.col("type") == "CONTRACTOR") & F.col("is_active")
    owners = (orgs.where(F.col("type").isin("CONTRACTOR", "LANDFILL"))
              .select(F.col("id").alias("owner"), F.when(active_contractor, F.col("parent_org_id")).alias("parent"))
              .join(kgus.withColumnRenamed("kgu_id", "overseer"), F.col("parent") == F.col("overseer"), "left"))
    issuers = kgus.withColumnRenamed("kgu_id", "issuer")
    known = (rows.join(owners, F.col("contractor_id") == F.col("owner"), "left")
             .join(issuers, F.col("created_by_org_id") == F.col("issuer"), "left"))

    def caller(scope_type: str, org_id):
        return F.struct(F.lit(scope_type).alias("scope_type"), org_id.cast("long").alias("org_id"))

    callers = F.array_distinct(F.array(caller("CITY", F.lit(None)), caller("KGU", F.col("issuer")),
                                       caller("KGU", F.col("overseer")), caller("CONTRACTOR", F.col("owner"))))
    tagged = known.select(*rows.columns, F.explode(callers).alias("caller")).select(*rows.columns, "caller.*")
    return tagged.where("scope_type = 'CITY' OR org_id IS NOT NULL")


def org_daily_scorecard(trip_daily_rows: DataFrame, violation_daily_rows: DataFrame, organizations: DataFrame) -> DataFrame:
    """Daily trips, volume, violations and active crews for the city and every organization at once.

    Works from the daily rollups, so trips are not read again.  ``main_violation``
    is the day's most frequent type, ties by its text.
    """
    caller_day = ["scope_type", "org_id", "bucket"]
    days = _tag_callers(trip_daily_rows, organizations).groupBy(*caller_day).agg(
        F.sum("total_trips").cast("long").alias("trips"), resum_volume("total_volume_m3").alias("volume_m3"),
        F.sum("violation_count").cast("long").alias("violations"), F.count_distinct("driver_id").alias("drivers"),
        F.count_distinct("vehicle_id").alias("vehicles"), F.count_distinct("cleaning_area_id").alias("areas"))
    types = (_tag_callers(violation_daily_rows, organizations).groupBy(*caller_day, "violation_type")
             .agg(F.sum("violation_count").alias("n")))
    main = types.groupBy(*[F.col(key).alias(f"v_{key}") for key in caller_day]).agg(
        F.min(F.struct((-F.col("n")).alias("n"), "violation_type")).alias("most"))
    same = [F.col(key).eqNullSafe(F.col(f"v_{key}")) for key in caller_day]
    return days.join(main, same, "left").select(*days.columns, F.col("most.violation_type").alias("main_violation"))


def contractor_performance_all_kgus(tables: Tables, rng: TimeRange, k: int = 10) -> DataFrame:
    """Top-``k`` contractor performance under every agency's own KGU scope, with ``kgu_id``."""
    orgs = tables["organizations"]
    trips = tables.in_range("trips", "entry_at", rng)
    fact = _tag_kgus(join_tickets(trips, tables["tickets"], "left"), orgs)
    per = (fact.where(F.col("contractor_id").isNotNull())
           .groupBy("kgu_id", "contractor_id").agg(
               F.count(F.lit(1)).alias("trip_count"), volume_avg().alias("avg_volume"),
               count_when(is_violation("status")).alias("_viol"),
               F.count_distinct("driver_id").alias("active_drivers")))
    rank = F.row_number().over(Window.partitionBy("kgu_id")
                               .orderBy(F.desc("trip_count"), F.asc("contractor_id")))
    top = per.withColumn("_rank", rank).where(F.col("_rank") <= k)
    names = orgs.select(F.col("id").alias("o_id"), F.col("name").alias("o_name"))
    return top.join(names, top["contractor_id"] == names["o_id"], "left").select(
        "kgu_id", "contractor_id", label("o_name", "Contractor").alias("contractor_name"),
        "trip_count", "avg_volume", ratio(F.col("_viol"), F.col("trip_count")).alias("violation_rate"),
        "active_drivers", (F.col("trip_count") / F.lit(float(max(k, 1)))).alias("utilization"))


def dashboard_stats_all_orgs(tables: Tables, rng: TimeRange) -> DataFrame:
    """Headline dashboard counts for every agency (KGU scope) and contractor (CONTRACTOR scope).

    As in the single dashboard, open trips (any date) and in-range trips are
    read as two filtered inputs before the ticket join.
    """
    orgs = tables["organizations"]
    zero = F.lit(0).cast("long")

    def visible(trips: DataFrame) -> DataFrame:
        fact = join_tickets(trips, tables["tickets"], "left")
        kgu = _tag_kgus(fact, orgs).select(F.col("kgu_id").alias("org_id"), F.lit("KGU").alias("scope_type"),
                                           "exit_at", "status")
        contractor = fact.where(F.col("contractor_id").isNotNull()).select(
            F.col("contractor_id").alias("org_id"), F.lit("CONTRACTOR").alias("scope_type"), "exit_at", "status")
        return kgu.unionByName(contractor)

    open_counts = (visible(tables["trips"].where(F.col("exit_at").isNull()))
                   .groupBy("org_id", "scope_type")
                   .agg(F.count(F.lit(1)).alias("active_trips"))
                   .select("org_id", "scope_type", "active_trips", zero.alias("completed_trips"),
                           zero.alias("violations"), zero.alias("tickets_in_progress")))
    range_counts = (visible(tables.in_range("trips", "entry_at", rng))
                    .groupBy("org_id", "scope_type")
                    .agg(count_when(F.col("exit_at").isNotNull()).alias("completed_trips"),
                         count_when(is_violation("status")).alias("violations"))
                    .select("org_id", "scope_type", zero.alias("active_trips"), "completed_trips",
                            "violations", zero.alias("tickets_in_progress")))
    working = tables["tickets"].where(F.col("status").isin("IN_PROGRESS", "COMPLETED"))

    def ticket_counts(owner: str, scope_type: str) -> DataFrame:
        return (working.where(F.col(owner).isNotNull()).groupBy(F.col(owner).alias("org_id"))
                .agg(F.count(F.lit(1)).alias("tickets_in_progress"))
                .select("org_id", F.lit(scope_type).alias("scope_type"), zero.alias("active_trips"),
                        zero.alias("completed_trips"), zero.alias("violations"),
                        "tickets_in_progress"))

    counts = (open_counts.unionByName(range_counts)
              .unionByName(ticket_counts("created_by_org_id", "KGU"))
              .unionByName(ticket_counts("contractor_id", "CONTRACTOR")))
    members = orgs.where(F.col("type").isin("KGU", "CONTRACTOR")).select(
        F.col("id").alias("org_id"), F.col("type").alias("scope_type"))
    measures = ("active_trips", "completed_trips", "violations", "tickets_in_progress")
    per = counts.groupBy("org_id", "scope_type").agg(*[F.sum(m).alias(m) for m in measures])
    return members.join(per, ["org_id", "scope_type"], "left").select(
        "org_id", "scope_type", *[F.coalesce(F.col(m), zero).cast("long").alias(m) for m in measures])


def area_service_gaps(tables: Tables, scope: Scope, rng: TimeRange) -> DataFrame:
    """Cleaning areas in the caller's work orders (all areas for CITY) without trips in range."""
    validate(scope)
    areas = tables["cleaning_areas"].select("id", "name")
    if scope.type != "CITY":
        named = (scope_tickets(tables["tickets"], scope).where(F.col("cleaning_area_id").isNotNull())
                 .select(F.col("cleaning_area_id").alias("named_id")).distinct())
        areas = areas.join(named, areas["id"] == named["named_id"], "left_semi")
    served = (area_activity(tables, scope, rng).where(F.col("cleaning_area_id").isNotNull())
              .select(F.col("cleaning_area_id").alias("served_id")))
    return areas.join(served, areas["id"] == served["served_id"], "left_anti")


# Reference SQL (DuckDB) stating what each report returns; tests compare the reports with it.

_KGU_VIEW = """
kg AS (SELECT id AS kgu_id FROM organizations WHERE type = 'KGU'),
v AS (
  SELECT kg.kgu_id, f.* FROM kg, f
  WHERE f.created_by_org_id = kg.kgu_id
     OR EXISTS (SELECT 1 FROM organizations o WHERE o.id = f.contractor_id AND o.parent_org_id = kg.kgu_id
                AND o.type = 'CONTRACTOR' AND o.is_active)
)
"""

CONTRACTOR_PERFORMANCE_ALL_KGUS_SQL = """
WITH f AS (SELECT tr.*, tk.contractor_id, tk.created_by_org_id FROM trips tr
           LEFT JOIN tickets tk ON tr.ticket_id = tk.id WHERE tr.entry_at BETWEEN {FROM} AND {TO}),
""" + _KGU_VIEW + """,
a AS (
  SELECT kgu_id, contractor_id, count(*) AS trip_count, {VOL_AVG} AS avg_volume,
         count(*) FILTER (WHERE {VIOL}) AS viol, count(DISTINCT driver_id) AS active_drivers
  FROM v WHERE contractor_id IS NOT NULL GROUP BY kgu_id, contractor_id
),
r AS (SELECT *, row_number() OVER (PARTITION BY kgu_id ORDER BY trip_count DESC, contractor_id) AS rn FROM a)
SELECT r.kgu_id, r.contractor_id, coalesce(o.name, 'Contractor') AS contractor_name, r.trip_count,
       r.avg_volume, CAST(r.viol AS DOUBLE) / r.trip_count AS violation_rate, r.active_drivers,
       r.trip_count / 10.0 AS utilization
FROM r LEFT JOIN organizations o ON o.id = r.contractor_id
WHERE r.rn <= 10
"""

DASHBOARD_STATS_ALL_ORGS_SQL = """
WITH f AS (SELECT tr.*, tk.contractor_id, tk.created_by_org_id FROM trips tr
           LEFT JOIN tickets tk ON tr.ticket_id = tk.id),
""" + _KGU_VIEW + """,
seen AS (
  SELECT kgu_id AS org_id, exit_at, entry_at, status FROM v
  UNION ALL
  SELECT o.id, f.exit_at, f.entry_at, f.status FROM f JOIN organizations o
    ON o.id = f.contractor_id AND o.type = 'CONTRACTOR'
),
t AS (
  SELECT org_id, count(*) FILTER (WHERE exit_at IS NULL) AS active_trips,
         count(*) FILTER (WHERE exit_at IS NOT NULL AND entry_at BETWEEN {FROM} AND {TO}) AS completed_trips,
         count(*) FILTER (WHERE entry_at BETWEEN {FROM} AND {TO} AND {VIOL}) AS violations
  FROM seen GROUP BY org_id
),
k AS (
  SELECT o.id AS org_id, count(tk.id) AS n FROM organizations o JOIN tickets tk
    ON tk.status IN ('IN_PROGRESS', 'COMPLETED')
   AND ((o.type = 'KGU' AND tk.created_by_org_id = o.id) OR (o.type = 'CONTRACTOR' AND tk.contractor_id = o.id))
  GROUP BY o.id
)
SELECT o.id AS org_id, o.type AS scope_type, coalesce(t.active_trips, 0) AS active_trips,
       coalesce(t.completed_trips, 0) AS completed_trips, coalesce(t.violations, 0) AS violations,
       coalesce(k.n, 0) AS tickets_in_progress
FROM organizations o LEFT JOIN t ON t.org_id = o.id LEFT JOIN k ON k.org_id = o.id
WHERE o.type IN ('KGU', 'CONTRACTOR')
"""

AREA_SERVICE_GAPS_SQL = """
WITH served AS (SELECT DISTINCT cleaning_area_id FROM {TI} WHERE cleaning_area_id IS NOT NULL)
SELECT c.id, c.name FROM cleaning_areas c
WHERE ('{SCOPE_TYPE}' = 'CITY'
       OR c.id IN (SELECT cleaning_area_id FROM tickets WHERE ({TICKET_SCOPE}) AND cleaning_area_id IS NOT NULL))
  AND c.id NOT IN (SELECT cleaning_area_id FROM served)
"""

_CALLERS_SQL = """
SELECT s.scope_type, s.org_id, r.* FROM ({rows}) r JOIN (
  SELECT 'CITY' AS scope_type, NULL AS org_id, 'CITY' AS type
  UNION ALL SELECT CASE type WHEN 'KGU' THEN 'KGU' ELSE 'CONTRACTOR' END, id, type FROM organizations
  WHERE type IN ('KGU', 'CONTRACTOR', 'LANDFILL')) s
ON s.scope_type = 'CITY'
  OR (s.scope_type = 'CONTRACTOR' AND r.contractor_id = s.org_id)
  OR (s.scope_type = 'KGU' AND (r.created_by_org_id = s.org_id OR r.contractor_id IN (
        SELECT c.id FROM organizations c WHERE c.parent_org_id = s.org_id AND c.type = 'CONTRACTOR' AND c.is_active)))
"""

ORG_DAILY_SCORECARD_SQL = (
    "WITH t AS (" + _CALLERS_SQL.replace("{rows}", TRIP_DAILY_SQL) + "),\n"
    "v AS (SELECT scope_type, org_id, bucket, violation_type, sum(violation_count) AS n FROM ("
    + _CALLERS_SQL.replace("{rows}", VIOLATION_DAILY_SQL) + ") GROUP BY ALL),\n" + """
m AS (SELECT scope_type, org_id, bucket, arg_min(violation_type, (-n, violation_type)) AS main_violation
      FROM v GROUP BY ALL)
SELECT t.scope_type, t.org_id, t.bucket, CAST(sum(total_trips) AS BIGINT) AS trips,
       CAST(sum(CAST(round(total_volume_m3 * 1000000.0) AS BIGINT)) AS DOUBLE) / 1000000.0 AS volume_m3,
       CAST(sum(violation_count) AS BIGINT) AS violations, count(DISTINCT driver_id) AS drivers,
       count(DISTINCT vehicle_id) AS vehicles, count(DISTINCT cleaning_area_id) AS areas,
       any_value(m.main_violation) AS main_violation
FROM t LEFT JOIN m ON m.scope_type = t.scope_type AND m.org_id IS NOT DISTINCT FROM t.org_id AND m.bucket = t.bucket
GROUP BY t.scope_type, t.org_id, t.bucket
""")
