"""Trip leaderboards, statistics and trip cards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plowline.functions.measures import (
    MICROS_PER_MINUTE, duration_micros, label, volume_avg, volume_sum,
)
from plowline.functions.ranking import percentile_disc, top_k, with_share
from plowline.functions.time import TimeRange
from plowline.plans.facts import join_tickets, trip_fact
from plowline.plans.scope import Scope, scope_trips
from plowline.sources.events import earliest_copies
from plowline.sources.tables import Tables


def _leaders(fact: DataFrame, key: str, names: DataFrame, fallback: str, k: int) -> DataFrame:
    per = (fact.where(F.col(key).isNotNull())
           .groupBy(F.col(key).alias("id"))
           .agg(F.count(F.lit(1)).alias("count"), volume_sum().alias("volume")))
    top = top_k(per, "count", "id", k)
    labelled = top.join(names, top["id"] == names["name_id"], "left").select(
        "id", label("label", fallback).alias("name"), "count", "volume")
    return with_share(labelled, "count").orderBy(F.desc("count"), F.asc("id"))


def top_drivers(tables: Tables, scope: Scope, rng: TimeRange, k: int = 5) -> DataFrame:
    """The ``k`` drivers with most trips in range, with volume and share among the ``k``."""
    names = tables["drivers"].select(F.col("id").alias("name_id"), F.col("full_name").alias("label"))
    return _leaders(trip_fact(tables, scope, rng, None), "driver_id", names, "Driver", k)


def top_contractors(tables: Tables, scope: Scope, rng: TimeRange, k: int = 5) -> DataFrame:
    """The ``k`` ticket contractors with most trips in range, with volume and share."""
    names = tables["organizations"].select(F.col("id").alias("name_id"), F.col("name").alias("label"))
    return _leaders(trip_fact(tables, scope, rng, "left"), "contractor_id", names, "Contractor", k)


def trip_duration_stats(tables: Tables, scope: Scope, rng: TimeRange) -> DataFrame:
    """One row: mean and exact discrete 95th-percentile trip duration in minutes.

    An open trip lasts 0 minutes; negative spans are kept.  Both are 0 on no
    trips.  The mean comes from the same histogram pass as the percentile.
    """
    fact = trip_fact(tables, scope, rng, None).select(duration_micros().alias("dur_us"))
    p95 = percentile_disc(fact, [], "dur_us", 0.95)
    return p95.agg(
        F.coalesce(F.max(F.col("total").cast("double") / F.col("n") / F.lit(MICROS_PER_MINUTE)),
                   F.lit(0.0)).alias("avg_minutes"),
        F.coalesce(F.max(F.col("dur_us") / F.lit(MICROS_PER_MINUTE)), F.lit(0.0)).alias("p95_minutes"))


def trip_volume_stats(tables: Tables, scope: Scope, rng: TimeRange) -> DataFrame:
    """One row: mean, largest and smallest non-NULL entry volume; 0 each when none."""
    fact = trip_fact(tables, scope, rng, None)
    return fact.agg(
        volume_avg().alias("avg_volume"),
        F.coalesce(F.max("detected_volume_entry"), F.lit(0.0)).alias("max_volume"),
        F.coalesce(F.min("detected_volume_entry"), F.lit(0.0)).alias("min_volume"),
    )


def trip_duration_p95_by_contractor(tables: Tables, rng: TimeRange) -> DataFrame:
    """Per non-NULL ticket contractor: trips, exact mean and discrete 95th-percentile duration."""
    fact = (trip_fact(tables, Scope.city(), rng, "left")
            .where(F.col("contractor_id").isNotNull())
            .select("contractor_id", duration_micros().alias("dur_us")))
    p95 = percentile_disc(fact, ["contractor_id"], "dur_us", 0.95)
    return p95.select(
        "contractor_id", F.col("n").alias("trip_count"),
        (F.col("total").cast("double") / F.col("n") / F.lit(MICROS_PER_MINUTE)).alias("avg_minutes"),
        (F.col("dur_us") / F.lit(MICROS_PER_MINUTE)).alias("p95_minutes"))


def trip_duration_p95_approx(tables: Tables, rng: TimeRange, accuracy: int = 10_000) -> DataFrame:
    """Approximate 95th-percentile duration per contractor with a bounded rank error.

    Uses Spark's Greenwald-Khanna ``percentile_approx``: memory per group is
    bounded by ``accuracy`` and the returned value occurs in the data with a
    rank error of at most ``n / accuracy`` (0.01% of rows by default).
    """
    fact = (trip_fact(tables, Scope.city(), rng, "left")
            .where(F.col("contractor_id").isNotNull())
            .select("contractor_id", duration_micros().alias("dur_us")))
    return fact.groupBy("contractor_id").agg(
        F.count(F.lit(1)).alias("trip_count"),
        (F.percentile_approx("dur_us", 0.95, accuracy) / F.lit(MICROS_PER_MINUTE)).alias("p95_minutes"),
    )


def _labelled_trips(tables: Tables, trips: DataFrame) -> DataFrame:
    fact = join_tickets(trips, tables["tickets"], "left")
    drivers = tables["drivers"].select(F.col("id").alias("d_id"), F.col("full_name").alias("driver_name"))
    vehicles = tables["vehicles"].select(F.col("id").alias("v_id"),
                                         F.col("plate_number").alias("vehicle_plate"))
    orgs = tables["organizations"].select(F.col("id").alias("o_id"), F.col("name").alias("contractor_name"))
    return (fact.join(drivers, fact["driver_id"] == drivers["d_id"], "left")
            .join(vehicles, fact["vehicle_id"] == vehicles["v_id"], "left")
            .join(orgs, fact["contractor_id"] == orgs["o_id"], "left"))


DETAIL_COLUMNS = (
    "trip_id", "ticket_id", "ticket_name", "driver_id", "driver_name", "vehicle_id",
    "vehicle_plate", "contractor_id", "contractor_name", "cleaning_area_id", "polygon_id",
    "status", "entry_at", "exit_at", "detected_volume_entry", "detected_volume_exit",
)
EVENT_COLUMNS = ("entry_lpr", "exit_lpr", "entry_volume", "exit_volume")


def _selected_trips(tables: Tables, scope: Scope, trip_ids: DataFrame | None) -> DataFrame:
    trips = scope_trips(tables["trips"], tables["tickets"], tables["organizations"], scope)
    if trip_ids is not None:
        ids = trip_ids.select(F.col(trip_ids.columns[0]).alias("wanted_id"))
        trips = trips.join(ids, trips["id"] == ids["wanted_id"], "left_semi")
    return trips


def trip_details(tables: Tables, scope: Scope, trip_ids: DataFrame | None = None) -> DataFrame:
    """Trip records with ticket, driver, vehicle and contractor labels (no fallbacks, no range).

    ``trip_ids`` is an optional one-column frame of wanted trip ids; unknown or
    out-of-scope ids give no row.
    """
    trips = _selected_trips(tables, scope, trip_ids)
    rows = _labelled_trips(tables, trips).withColumnRenamed("id", "trip_id")
    return rows.select(*DETAIL_COLUMNS)


EVENT_REFS = (
    ("entry_lpr", "entry_lpr_event_id", "lpr"),
    ("exit_lpr", "exit_lpr_event_id", "lpr"),
    ("entry_volume", "entry_volume_event_id", "volume"),
    ("exit_volume", "exit_volume_event_id", "volume"),
)


def resolved_events(tables: Tables, trips: DataFrame, few: bool = False) -> DataFrame:
    """Per trip with any event reference: its four event structs (``trip_key`` and the four slots).

    Each trip's four references are unpivoted into narrow rows and looked up
    in one join against the earliest copies of both event logs (tagged by
    kind), then regrouped per trip.  Only narrow (trip, slot, event) rows are
    shuffled, instead of re-shuffling the whole trip row once per reference.
    With ``few`` (cards for chosen trips) the event logs are first restricted
    to the referenced ids, so only those events are deduplicated.
    """
    refs = F.array(*[F.struct(F.lit(slot).alias("slot"), F.lit(kind).alias("kind"), F.col(col).alias("ref"))
                     for slot, col, kind in EVENT_REFS])
    wanted = (trips.select(F.col("id").alias("trip_key"), F.explode(refs).alias("r"))
              .select("trip_key", "r.*").where(F.col("ref").isNotNull()))
    def referenced(name: str, kind: str) -> DataFrame:
        rows = tables[name]
        if few:
            ids = wanted.where(F.col("kind") == F.lit(kind)).select(F.col("ref").alias("id"))
            rows = rows.join(ids, "id", "left_semi")
        return earliest_copies(rows).select(F.lit(kind).alias("e_kind"), "id", "camera_id", "photo_url",
                                            "detected_at")

    events = referenced("lpr_events", "lpr").unionByName(referenced("volume_events", "volume"))
    found = wanted.join(events, (wanted["kind"] == events["e_kind"]) & (wanted["ref"] == events["id"]),
                        "inner").select(
        "trip_key", "slot",
        F.struct(F.col("id").alias("event_id"), "camera_id", "photo_url",
                 F.col("detected_at").alias("captured_at")).alias("event"))
    grouped = found.groupBy("trip_key").agg(F.collect_list(F.struct("slot", "event")).alias("_events"))
    return grouped.select("trip_key", *[_slot_event(slot).alias(slot) for slot, _, _ in EVENT_REFS])


def _slot_event(slot: str):
    """The event struct of one slot from a trip's collected (slot, event) list, NULL if absent."""
    matching = F.filter("_events", lambda e: e["slot"] == F.lit(slot))
    return F.try_element_at(matching, F.lit(1))["event"]


def attach_events(tables: Tables, trips: DataFrame, few: bool = False) -> DataFrame:
    """Add the four camera-event structs of each trip (NULL when the id is NULL or dangling).

    Repeatedly delivered events resolve to their earliest-received copy, so an
    event id matches one row and the join never multiplies trips.
    """
    found = resolved_events(tables, trips, few)
    return trips.join(found, trips["id"] == found["trip_key"], "left").drop("trip_key")


def trip_events(tables: Tables, trips: DataFrame | None = None) -> DataFrame:
    """Each trip's entry and exit plate reads and load measurements as event structs."""
    trips = tables["trips"] if trips is None else trips
    return attach_events(tables, trips).select(F.col("id").alias("trip_id"), *EVENT_COLUMNS)


def trip_card(tables: Tables, scope: Scope, trip_ids: DataFrame | None = None) -> DataFrame:
    """Labelled trip records with their four camera events, for a caller's scope."""
    trips = _selected_trips(tables, scope, trip_ids)
    rows = attach_events(tables, _labelled_trips(tables, trips), few=trip_ids is not None)
    return rows.withColumnRenamed("id", "trip_id").select(*DETAIL_COLUMNS, *EVENT_COLUMNS)


# Reference SQL (DuckDB) stating what each report returns; tests compare the reports with it.

TOP_DRIVERS_SQL = """
WITH a AS (SELECT driver_id AS id, count(*) AS count, {VOL_SUM} AS volume
           FROM {TL} WHERE driver_id IS NOT NULL GROUP BY driver_id
           ORDER BY count DESC, id ASC LIMIT 5)
SELECT a.id, coalesce(d.full_name, 'Driver') AS name, a.count, a.volume,
       CAST(a.count AS DOUBLE) / sum(a.count) OVER () AS share
FROM a LEFT JOIN drivers d ON d.id = a.id
"""

TOP_CONTRACTORS_SQL = """
WITH a AS (SELECT contractor_id AS id, count(*) AS count, {VOL_SUM} AS volume
           FROM {TL} WHERE contractor_id IS NOT NULL GROUP BY contractor_id
           ORDER BY count DESC, id ASC LIMIT 5)
SELECT a.id, coalesce(o.name, 'Contractor') AS name, a.count, a.volume,
       CAST(a.count AS DOUBLE) / sum(a.count) OVER () AS share
FROM a LEFT JOIN organizations o ON o.id = a.id
"""

TRIP_DURATION_STATS_SQL = """
WITH d AS (SELECT {DUR_US} AS us FROM {TL}),
r AS (SELECT us, row_number() OVER (ORDER BY us) AS rn, count(*) OVER () AS n FROM d)
SELECT coalesce((SELECT CAST(sum(us) AS DOUBLE) / count(us) / 60000000.0 FROM d), 0.0) AS avg_minutes,
       coalesce((SELECT us / 60000000.0 FROM r WHERE rn = (19 * n + 19) // 20), 0.0) AS p95_minutes
"""

TRIP_VOLUME_STATS_SQL = """
SELECT {VOL_AVG} AS avg_volume, coalesce(max(detected_volume_entry), 0.0) AS max_volume,
       coalesce(min(detected_volume_entry), 0.0) AS min_volume
FROM {TL}
"""

TRIP_DURATION_P95_BY_CONTRACTOR_SQL = """
WITH d AS (SELECT contractor_id, {DUR_US} AS us FROM {TL_ALL} WHERE contractor_id IS NOT NULL),
r AS (SELECT contractor_id, us, row_number() OVER (PARTITION BY contractor_id ORDER BY us) AS rn,
             count(*) OVER (PARTITION BY contractor_id) AS n FROM d)
SELECT contractor_id, count(*) AS trip_count,
       CAST(sum(us) AS DOUBLE) / count(us) / 60000000.0 AS avg_minutes,
       max(CASE WHEN rn = (19 * n + 19) // 20 THEN us END) / 60000000.0 AS p95_minutes
FROM r GROUP BY contractor_id
"""

TRIP_DETAILS_SQL = """
SELECT tr.id AS trip_id, tr.ticket_id, tk.name AS ticket_name, tr.driver_id, d.full_name AS driver_name,
       tr.vehicle_id, v.plate_number AS vehicle_plate, tk.contractor_id, o.name AS contractor_name,
       tk.cleaning_area_id, tr.polygon_id, tr.status, tr.entry_at, tr.exit_at,
       tr.detected_volume_entry, tr.detected_volume_exit
FROM trips tr
LEFT JOIN tickets tk ON tk.id = tr.ticket_id
LEFT JOIN drivers d ON d.id = tr.driver_id
LEFT JOIN vehicles v ON v.id = tr.vehicle_id
LEFT JOIN organizations o ON o.id = tk.contractor_id
WHERE tr.id IN (SELECT s.id FROM trips s LEFT JOIN tickets st ON s.ticket_id = st.id WHERE ({SCOPE}))
"""

_EVENT_CTES = """
lpr AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at) AS rn
                       FROM lpr_events) WHERE rn = 1),
vol AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at) AS rn
                       FROM volume_events) WHERE rn = 1)
"""


def _event(alias: str) -> str:
    return (f"CASE WHEN {alias}.id IS NULL THEN NULL ELSE struct_pack(event_id := {alias}.id, "
            f"camera_id := {alias}.camera_id, photo_url := {alias}.photo_url, "
            f"captured_at := {alias}.detected_at) END")


_EVENT_JOINS = """
LEFT JOIN lpr el ON el.id = tr.entry_lpr_event_id
LEFT JOIN lpr xl ON xl.id = tr.exit_lpr_event_id
LEFT JOIN vol ev ON ev.id = tr.entry_volume_event_id
LEFT JOIN vol xv ON xv.id = tr.exit_volume_event_id
"""

_EVENT_COLUMNS = (f"{_event('el')} AS entry_lpr, {_event('xl')} AS exit_lpr, "
                  f"{_event('ev')} AS entry_volume, {_event('xv')} AS exit_volume")

TRIP_EVENTS_SQL = f"""
WITH {_EVENT_CTES}
SELECT tr.id AS trip_id, {_EVENT_COLUMNS}
FROM trips tr {_EVENT_JOINS}
"""

TRIP_CARD_SQL = f"""
WITH {_EVENT_CTES}
SELECT tr.id AS trip_id, tr.ticket_id, tk.name AS ticket_name, tr.driver_id, d.full_name AS driver_name,
       tr.vehicle_id, v.plate_number AS vehicle_plate, tk.contractor_id, o.name AS contractor_name,
       tk.cleaning_area_id, tr.polygon_id, tr.status, tr.entry_at, tr.exit_at,
       tr.detected_volume_entry, tr.detected_volume_exit, {_EVENT_COLUMNS}
FROM trips tr
LEFT JOIN tickets tk ON tk.id = tr.ticket_id
LEFT JOIN drivers d ON d.id = tr.driver_id
LEFT JOIN vehicles v ON v.id = tr.vehicle_id
LEFT JOIN organizations o ON o.id = tk.contractor_id
{_EVENT_JOINS}
WHERE tr.id IN (SELECT s.id FROM trips s LEFT JOIN tickets st ON s.ticket_id = st.id WHERE ({{SCOPE}}))
"""
