"""Organization hierarchy closure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def org_hierarchy_closure(organizations: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Every (ancestor, descendant) pair reachable through parent links, with the shortest depth.

    A breadth-first expansion: each round joins the newest pairs to the parent
    links once more and keeps only pairs not seen before, so a cycle ends as
    soon as its pairs repeat and every pair keeps its smallest depth.  A parent
    id naming no organization forms a depth-1 pair and is not followed.  The
    loop runs one small join per level of the hierarchy (organizations are a
    dimension of a few hundred rows); ``max_depth`` optionally bounds it.
    """
    links = (organizations.where(F.col("parent_org_id").isNotNull())
             .select(F.col("id").alias("child"), F.col("parent_org_id").alias("parent"))
             .distinct())
    frontier = links.select(F.col("parent").alias("ancestor_id"), F.col("child").alias("descendant_id"),
                            F.lit(1).alias("depth"))
    known = frontier.cache()
    frontier = known
    depth = 1
    while max_depth is None or depth < max_depth:
        step = (frontier.join(links, frontier["ancestor_id"] == links["child"], "inner")
                .select(F.col("parent").alias("ancestor_id"), "descendant_id",
                        F.lit(depth + 1).alias("depth"))
                .distinct())
        fresh = step.join(known, ["ancestor_id", "descendant_id"], "left_anti").cache()
        if fresh.isEmpty():
            break
        known = known.unionByName(fresh).cache()
        frontier = fresh
        depth += 1
    return known


# Reference SQL (DuckDB) stating what the closure returns; tests compare the job with it.

ORG_HIERARCHY_CLOSURE_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT id AS child, parent_org_id AS parent FROM organizations WHERE parent_org_id IS NOT NULL
),
walk(ancestor_id, descendant_id, depth) AS (
  SELECT parent, child, 1 FROM links
  UNION
  SELECT l.parent, w.descendant_id, w.depth + 1
  FROM walk w JOIN links l ON l.child = w.ancestor_id
  WHERE w.depth < (SELECT count(*) FROM organizations)
)
SELECT ancestor_id, descendant_id, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY 1, 2
"""
