"""The scoped trip fact that most reports aggregate.

``trip_fact`` filters trips by entry time (a literal range that reaches the
Parquet scan), joins each trip to its work order (ticket) and applies the
caller's scope.  Two join flavours are used by the reports:

* ``left`` - every trip in range, ticket columns NULL when the ticket is
  missing or dangling;
* ``inner`` - only trips whose ticket exists.

When the scope is CITY and the report needs no ticket column, the ticket join
is skipped altogether: Catalyst cannot remove an unused outer join by itself.
The ticket join is a shuffle join on ``ticket_id`` (tickets grow with the
facts); adaptive execution splits a skewed partition such as the one holding
NULL ticket ids.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plowline.functions.time import TimeRange
from plowline.plans.scope import Scope, scope_predicate_rows, validate
from plowline.sources.tables import Tables

TICKET_COLUMNS = ("contractor_id", "created_by_org_id", "cleaning_area_id", "contract_id",
                  "ticket_name", "ticket_status")

# Columns report sections read from a shared fact; a persisted fact keeps only these.
SHARED_FACT_COLUMNS = ("id", "ticket_id", "driver_id", "vehicle_id", "camera_id", "polygon_id", "status",
                       "entry_at", "exit_at", "detected_volume_entry", "contractor_id", "created_by_org_id",
                       "cleaning_area_id", "contract_id")


def ticket_owners(tickets: DataFrame) -> DataFrame:
    """Ticket columns as joined onto trips (``tk_id`` is the ticket's id)."""
    return tickets.select(
        F.col("id").alias("tk_id"),
        "contractor_id", "created_by_org_id", "cleaning_area_id", "contract_id",
        F.col("name").alias("ticket_name"), F.col("status").alias("ticket_status"),
    )


def join_tickets(trips: DataFrame, tickets: DataFrame, how: str = "left") -> DataFrame:
    """Trips with their ticket's columns; ``how`` is 'left' or 'inner'."""
    if how not in ("left", "inner"):
        raise ValueError(f"ticket join must be left or inner, not {how!r}")
    joined = trips.join(ticket_owners(tickets), F.col("ticket_id") == F.col("tk_id"), how)
    return joined.drop("tk_id")


def trip_fact(tables: Tables, scope: Scope, rng: TimeRange | None, how: str | None = "left",
              ) -> DataFrame:
    """Trips with entry time in ``rng`` (all when None), joined to tickets and scoped.

    ``how=None`` means the caller needs no ticket column: CITY then skips the
    join, other scopes still use a left join to judge ownership.

    When ``tables.fact_memo`` is a dict, each distinct fact is built once,
    narrowed to the columns report sections read and persisted (memory,
    spilling to disk) for the other sections of a report.
    """
    validate(scope)
    memo = tables.fact_memo
    if memo is not None:
        key = (scope, rng, how if how is not None else (None if scope.type == "CITY" else "left"))
        if key not in memo:
            tables.fact_memo = None
            fact = trip_fact(tables, scope, rng, how)
            fact = fact.select(*[c for c in SHARED_FACT_COLUMNS if c in fact.columns])
            memo[key] = fact.persist(StorageLevel.MEMORY_AND_DISK)
            tables.fact_memo = memo
        return memo[key]
    trips = tables["trips"] if rng is None else tables.in_range("trips", "entry_at", rng)
    if scope.type == "TECHNICAL":
        trips = trips.where(F.lit(False))
    if how is None:
        if scope.type == "CITY":
            return trips
        how = "left"
    fact = join_tickets(trips, tables["tickets"], how)
    return scope_predicate_rows(fact, scope, tables["organizations"])
