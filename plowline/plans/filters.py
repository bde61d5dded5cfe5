"""Optional entity filters on trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plowline.plans.facts import join_tickets
from plowline.sources.tables import Tables


def entity_filter(tables: Tables, contractor_id=None, driver_id=None) -> DataFrame:
    """Trips of one ticket contractor and/or one driver: ``id, contractor_id, driver_id``.

    Both conditions must hold when both are given; NULL never matches.  One
    of them has to be given.
    """
    if contractor_id is None and driver_id is None:
        raise ValueError("give a contractor_id, a driver_id or both")
    trips = tables["trips"]
    if driver_id is not None:
        trips = trips.where(F.col("driver_id") == F.lit(driver_id))
    fact = join_tickets(trips, tables["tickets"], "left")
    if contractor_id is not None:
        fact = fact.where(F.col("contractor_id") == F.lit(contractor_id))
    return fact.select("id", "contractor_id", "driver_id")


def busiest_contractor(tables: Tables) -> int | None:
    """The contractor with most tickets, of several the one with the smallest id."""
    counts = tables["tickets"].where("contractor_id IS NOT NULL").groupBy("contractor_id").count()
    row = counts.orderBy(F.desc("count"), "contractor_id").first()
    return row["contractor_id"] if row else None


# Reference SQL (DuckDB) stating what the filters keep; tests compare with it.

TIME_RANGE_FILTER_SQL = "SELECT * FROM trips WHERE entry_at BETWEEN {FROM} AND {TO}"

ENTITY_FILTER_SQL = """
SELECT id, contractor_id, driver_id FROM (
  SELECT tr.id, tk.contractor_id, tr.driver_id FROM trips tr LEFT JOIN tickets tk ON tr.ticket_id = tk.id
) WHERE TRUE {ENTITY_OR_BUSIEST}
"""
