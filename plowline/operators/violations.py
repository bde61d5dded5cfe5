"""Violation leaderboards and breakdowns over raw trips.

A violation is a trip whose status is neither NULL nor 'OK'.  Unlike the trip
leaderboards, the unknown (NULL) contractor, driver or camera is a group of its
own and sorts after every known id on ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plowline.functions.measures import is_violation, label
from plowline.functions.ranking import top_k, with_share
from plowline.functions.time import TimeRange
from plowline.plans.facts import trip_fact
from plowline.plans.scope import Scope
from plowline.sources.tables import Tables

LEADER_KEYS = {
    "contractor": ("contractor_id", "organizations", "name", "Contractor"),
    "driver": ("driver_id", "drivers", "full_name", "Driver"),
    "camera": ("camera_id", "cameras", "name", "Camera"),
}


def violation_leaders(tables: Tables, scope: Scope, rng: TimeRange, by: str,
                      k: int = 5) -> DataFrame:
    """The ``k`` contractors, drivers or cameras with most violating trips, NULL key included.

    Columns ``id, name, count, share``; the camera variant is returned as
    ``camera_id, camera_name, error_events, share``.
    """
    if by not in LEADER_KEYS:
        raise ValueError(f"violation leaders are by contractor, driver or camera, not {by!r}")
    key, dim, name_col, fallback = LEADER_KEYS[by]
    fact = trip_fact(tables, scope, rng, "left" if by == "contractor" else None)
    per = (fact.where(is_violation("status")).groupBy(F.col(key).alias("id"))
           .agg(F.count(F.lit(1)).alias("count")))
    top = top_k(per, "count", "id", k)
    names = tables[dim].select(F.col("id").alias("name_id"), F.col(name_col).alias("label"))
    labelled = top.join(names, top["id"] == names["name_id"], "left").select(
        "id", label("label", fallback).alias("name"), "count")
    out = with_share(labelled, "count").orderBy(F.desc("count"), F.asc_nulls_last("id"))
    if by == "camera":
        out = out.select(F.col("id").alias("camera_id"), F.col("name").alias("camera_name"),
                         F.col("count").alias("error_events"), "share")
    return out


def violation_breakdown_by_contractor(tables: Tables, rng: TimeRange) -> DataFrame:
    """Violations by type within each ticket contractor, with the type's share of that contractor.

    The share's denominator is a window partitioned by contractor over the
    already aggregated (contractor, type) rows.
    """
    fact = trip_fact(tables, Scope.city(), rng, "left").where(is_violation("status"))
    per = fact.groupBy("contractor_id", F.col("status").alias("violation_type")).agg(
        F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy("contractor_id"))
    return per.withColumn("share", F.col("count") / total)


# Reference SQL (DuckDB) stating what each report returns; tests compare the reports with it.

VIOLATION_LEADERS_BY_CONTRACTOR_SQL = """
WITH a AS (SELECT contractor_id AS id, count(*) AS count FROM {TL} WHERE {VIOL}
           GROUP BY contractor_id ORDER BY count DESC, id ASC NULLS LAST LIMIT 5)
SELECT a.id, coalesce(o.name, 'Contractor') AS name, a.count,
       CAST(a.count AS DOUBLE) / sum(a.count) OVER () AS share
FROM a LEFT JOIN organizations o ON o.id = a.id
"""

VIOLATION_LEADERS_BY_DRIVER_SQL = """
WITH a AS (SELECT driver_id AS id, count(*) AS count FROM {TL} WHERE {VIOL}
           GROUP BY driver_id ORDER BY count DESC, id ASC NULLS LAST LIMIT 5)
SELECT a.id, coalesce(d.full_name, 'Driver') AS name, a.count,
       CAST(a.count AS DOUBLE) / sum(a.count) OVER () AS share
FROM a LEFT JOIN drivers d ON d.id = a.id
"""

VIOLATION_LEADERS_BY_CAMERA_SQL = """
WITH a AS (SELECT camera_id, count(*) AS error_events FROM {TL} WHERE {VIOL}
           GROUP BY camera_id ORDER BY error_events DESC, camera_id ASC NULLS LAST LIMIT 5)
SELECT a.camera_id, coalesce(c.name, 'Camera') AS camera_name, a.error_events,
       CAST(a.error_events AS DOUBLE) / sum(a.error_events) OVER () AS share
FROM a LEFT JOIN cameras c ON c.id = a.camera_id
"""

VIOLATION_BREAKDOWN_BY_CONTRACTOR_SQL = """
SELECT contractor_id, status AS violation_type, count(*) AS count,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY contractor_id) AS share
FROM {TL_ALL} WHERE {VIOL}
GROUP BY contractor_id, status
"""
