"""What gate cameras saw, compared with the trips that were recorded.

Loads are tied to the plate read just before them at the same camera, reads to
registered trucks by their plate, and reads of a truck to hauls and visits.
None of this needs a trip, so it can check the trips that contractors are paid
for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plowline.functions.ordering import session_starts
from plowline.functions.plates import normalize_plate
from plowline.operators.integrity import plate_register, registered_reads
from plowline.operators.occupancy import SLOT_MICROS, time_slots
from plowline.sources.events import earliest_copies
from plowline.sources.tables import Tables


def measured_load_trucks(tables: Tables, max_seconds: int = 60) -> DataFrame:
    """Every load measurement with the latest plate read at its camera, at most ``max_seconds`` earlier.

    Both logs are dealt out by camera and time slot and ordered there together.
    A read also goes into the next slot if a measurement there may still need
    it, so a busy camera is spread over its slots and no read is missed.
    """
    slot_us = max(SLOT_MICROS, max_seconds * 1_000_000)
    reach = F.col("detected_at") + F.expr(f"INTERVAL {int(max_seconds)} SECONDS")
    none = F.lit(None)
    reads = earliest_copies(tables["lpr_events"]).where("camera_id IS NOT NULL").select(
        "camera_id", F.explode(time_slots(F.col("detected_at"), reach, slot_us)).alias("slot"),
        "detected_at", F.lit(0).alias("kind"), "id", none.cast("double").alias("volume_m3"),
        F.struct(F.col("id").alias("event_id"), "plate_number", F.col("detected_at").alias("seen")).alias("read"))
    loads = earliest_copies(tables["volume_events"]).select(
        "camera_id", F.floor(F.unix_micros("detected_at") / F.lit(slot_us)).alias("slot"),
        "detected_at", F.lit(1).alias("kind"), "id", "volume_m3", none.cast(reads.schema["read"].dataType).alias("read"))
    so_far = (Window.partitionBy("camera_id", "slot").orderBy("detected_at", "kind", "id")
              .rowsBetween(Window.unboundedPreceding, 0))
    placed = reads.unionByName(loads).withColumn("last", F.last("read", ignorenulls=True).over(so_far)).where("kind = 1")
    lag_us = F.unix_micros("detected_at") - F.unix_micros("last.seen")
    found = placed.withColumn("last", F.when(lag_us <= max_seconds * 1_000_000, F.col("last"))).select(
        F.col("id").alias("volume_event_id"), "camera_id", F.col("detected_at").alias("measured_at"), "volume_m3",
        "last.event_id", "last.plate_number", (lag_us / F.lit(1_000_000.0)).alias("lag"))
    register = plate_register(tables)
    return found.join(register, normalize_plate("plate_number") == F.col("reg_key"), "left").select(
        "volume_event_id", "camera_id", "measured_at", "volume_m3", "event_id", "plate_number",
        F.col("reg_vehicle").alias("vehicle_id"), F.when(F.col("event_id").isNotNull(), F.col("lag")).alias("lag_seconds"))


def _camera_sites(tables: Tables) -> DataFrame:
    return tables["cameras"].select(F.col("id").alias("cam_id"), "polygon_id")


def unrecorded_hauls(tables: Tables, gap_minutes: int = 60) -> DataFrame:
    """Visits of registered trucks to site gates that no recorded trip explains.

    Reads that a trip names, and reads during any trip of the same truck, are
    explained.  What is left forms a visit until the truck is unseen at the site
    for more than ``gap_minutes``.  Trips and reads meet by truck and time slot.
    """
    trips = tables["trips"]
    named = trips.select(F.explode(F.array("entry_lpr_event_id", "exit_lpr_event_id")).alias("event_id"))
    until = F.coalesce("exit_at", "entry_at")
    busy = trips.where(F.col("vehicle_id").isNotNull() & (until >= F.col("entry_at"))).select(
        F.col("vehicle_id").alias("trip_vehicle"), "entry_at", until.alias("until"),
        F.explode(time_slots(F.col("entry_at"), until)).alias("trip_slot"))
    seen = (registered_reads(tables).where("matches = 1").join(named, "event_id", "left_anti")
            .withColumn("slot", F.floor(F.unix_micros("detected_at") / F.lit(SLOT_MICROS))))
    during = ((F.col("vehicle_id") == F.col("trip_vehicle")) & (F.col("slot") == F.col("trip_slot"))
              & F.col("detected_at").between(F.col("entry_at"), F.col("until")))
    left = seen.join(busy, during, "left_anti")
    placed = left.join(_camera_sites(tables), F.col("camera_id") == F.col("cam_id"), "left").select(
        "vehicle_id", "polygon_id", "event_id", "detected_at")
    visits = session_starts(placed, ["vehicle_id", "polygon_id"], "detected_at", "event_id", gap_minutes * 60_000_000,
                            "first_seen")
    owners = tables["vehicles"].select(F.col("id").alias("v_id"), "contractor_id")
    counted = visits.groupBy("vehicle_id", "polygon_id", "first_seen").agg(
        F.max("detected_at").alias("last_seen"), F.count(F.lit(1)).alias("reads"))
    return counted.join(owners, F.col("vehicle_id") == F.col("v_id"), "left").select(
        "vehicle_id", "polygon_id", "first_seen", "last_seen", "reads", "contractor_id")


def hauls_from_sensors(tables: Tables, max_hours: float = 3.0) -> DataFrame:
    """Every truck's hauls rebuilt from plate reads and load measurements alone.

    Reads of a truck at a site alternate between entry and exit; after more than
    ``max_hours`` without one, the next read is an entry again.  So a read's
    place since the last such break tells what it is.
    """
    sites = _camera_sites(tables).where("polygon_id IS NOT NULL")
    loads = (measured_load_trucks(tables).where("event_id IS NOT NULL").groupBy(F.col("event_id").alias("load_event"))
             .agg(F.min(F.struct("measured_at", "volume_event_id", "volume_m3")).alias("load")))
    reads = registered_reads(tables).where("matches = 1").join(sites, F.col("camera_id") == F.col("cam_id"))
    reads = reads.join(loads, F.col("event_id") == F.col("load_event"), "left").select(
        "vehicle_id", "polygon_id", "event_id", "detected_at", F.col("load.volume_m3").alias("volume_m3"))
    keys = ["vehicle_id", "polygon_id"]
    chains = session_starts(reads, keys, "detected_at", "event_id", round(max_hours * 3_600_000_000), "chain")
    place = F.row_number().over(Window.partitionBy(*keys, "chain").orderBy("detected_at", "event_id")) - 1
    hauls = (chains.withColumn("place", place)
             .groupBy(*keys, "chain", F.floor(F.col("place") / 2).alias("haul"))
             .agg(*[F.max(F.when(F.col("place") % 2 == side, F.struct("event_id", "detected_at", "volume_m3"))).alias(name)
                    for side, name in enumerate(("entry", "exit"))]))
    return hauls.select(
        F.col("entry.event_id").alias("entry_event_id"), *keys, F.col("entry.detected_at").alias("entry_at"),
        F.col("exit.event_id").alias("exit_event_id"), F.col("exit.detected_at").alias("exit_at"),
        F.col("entry.volume_m3").alias("entry_volume_m3"), F.col("exit.volume_m3").alias("exit_volume_m3"))


def latest_received(tables: Tables) -> dt.datetime:
    """When the latest event of either camera log was received; 1970 without any."""
    logs = tables["lpr_events"].select("created_at").unionByName(tables["volume_events"].select("created_at"))
    latest = logs.agg(F.unix_micros(F.max("created_at"))).first()[0] or 0
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=latest)


def photo_cleanup_list(tables: Tables, as_of: dt.datetime, keep_days: int = 30) -> DataFrame:
    """Gate-camera photos older than ``keep_days`` at ``as_of`` that no trip's card shows.

    A photo stays if any event that holds it is named by a trip or is too
    recent.  Deliveries of an event are put together before the lookup.
    """
    logs, named = None, None
    for kind, table, columns in (("lpr", "lpr_events", ("entry_lpr_event_id", "exit_lpr_event_id")),
                                 ("volume", "volume_events", ("entry_volume_event_id", "exit_volume_event_id"))):
        rows = tables[table].where("photo_url IS NOT NULL").select(F.lit(kind).alias("kind"), "id", "photo_url", "detected_at")
        refs = tables["trips"].select(F.lit(kind).alias("ref_kind"), F.explode(F.array(*columns)).alias("ref"))
        logs = rows if logs is None else logs.unionByName(rows)
        named = refs if named is None else named.unionByName(refs)
    events = logs.groupBy("kind", "id", "photo_url").agg(F.max("detected_at").alias("detected_at"))
    # An event that several trips name is repeated here, but then its photo stays anyway.
    marked = events.join(named.where("ref IS NOT NULL"), (F.col("kind") == F.col("ref_kind")) & (F.col("id") == F.col("ref")), "left")
    photos = marked.groupBy("photo_url").agg(
        F.count(F.lit(1)).alias("events"), F.max("detected_at").alias("last_detected_at"),
        F.bool_or(F.col("ref").isNotNull()).alias("needed"))
    old = F.col("last_detected_at") < F.lit(as_of) - F.expr(f"INTERVAL {int(keep_days) * 24} HOURS")
    return photos.where(~F.col("needed") & old).drop("needed")


# Reference SQL (DuckDB) stating what each report returns; tests compare the reports with it.

_PLATE_KEY = ("translate(regexp_replace(upper({c}), '\\s+', '', 'g'), "
              "'АВСЕНКМОРТХУ', 'ABCEHKMOPTXY')")

_READS_SQL = f"""
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at) AS rn FROM lpr_events)
      WHERE rn = 1),
reg AS (SELECT {_PLATE_KEY.format(c='plate_number')} AS k, CASE WHEN count(*) = 1 THEN min(id) END AS vehicle_id
        FROM vehicles WHERE plate_number IS NOT NULL GROUP BY 1),
one AS (SELECT r.id, r.camera_id, r.detected_at, reg.vehicle_id
        FROM r JOIN reg ON reg.k = {_PLATE_KEY.format(c='r.plate_number')} WHERE reg.vehicle_id IS NOT NULL)"""

_LOADS_SQL = f"""
m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at) AS rn FROM volume_events)
      WHERE rn = 1),
near AS (SELECT m.id AS volume_event_id, arg_max(r.id, (r.detected_at, r.id)) AS event_id
         FROM m JOIN r ON r.camera_id = m.camera_id AND r.detected_at <= m.detected_at
           AND r.detected_at >= m.detected_at - INTERVAL 60 SECONDS
         GROUP BY m.id),
loads AS (SELECT m.id AS volume_event_id, m.camera_id, m.detected_at AS measured_at, m.volume_m3, r.id AS event_id,
                 r.plate_number, reg.vehicle_id,
                 (epoch_us(m.detected_at) - epoch_us(r.detected_at)) / 1000000.0 AS lag_seconds
          FROM m LEFT JOIN near ON near.volume_event_id = m.id LEFT JOIN r ON r.id = near.event_id
          LEFT JOIN reg ON reg.k = {_PLATE_KEY.format(c='r.plate_number')})"""

MEASURED_LOAD_TRUCKS_SQL = f"WITH {_READS_SQL}, {_LOADS_SQL} SELECT * FROM loads"

UNRECORDED_HAULS_SQL = f"""
WITH {_READS_SQL},
e AS (
  SELECT one.*, c.polygon_id FROM one LEFT JOIN cameras c ON c.id = one.camera_id
  WHERE one.id NOT IN (SELECT entry_lpr_event_id FROM trips WHERE entry_lpr_event_id IS NOT NULL)
    AND one.id NOT IN (SELECT exit_lpr_event_id FROM trips WHERE exit_lpr_event_id IS NOT NULL)
    AND NOT EXISTS (SELECT 1 FROM trips t WHERE t.vehicle_id = one.vehicle_id
                    AND one.detected_at BETWEEN t.entry_at AND coalesce(t.exit_at, t.entry_at))
),
p AS (SELECT *, lag(detected_at) OVER (PARTITION BY vehicle_id, polygon_id ORDER BY detected_at, id) AS prev FROM e),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR detected_at > prev + INTERVAL 60 MINUTES THEN 1 ELSE 0 END)
                  OVER (PARTITION BY vehicle_id, polygon_id ORDER BY detected_at, id ROWS UNBOUNDED PRECEDING) AS visit
      FROM p)
SELECT s.vehicle_id, s.polygon_id, min(s.detected_at) AS first_seen, max(s.detected_at) AS last_seen,
       count(*) AS reads, any_value(v.contractor_id) AS contractor_id
FROM s LEFT JOIN vehicles v ON v.id = s.vehicle_id
GROUP BY s.vehicle_id, s.polygon_id, s.visit
"""

HAULS_FROM_SENSORS_SQL = f"""
WITH {_READS_SQL}, {_LOADS_SQL},
v AS (SELECT event_id, arg_min(coalesce(volume_m3, -1e300), (measured_at, volume_event_id)) AS volume_m3
      FROM loads WHERE event_id IS NOT NULL GROUP BY event_id),
e AS (SELECT one.id, one.vehicle_id, one.detected_at, c.polygon_id, nullif(v.volume_m3, -1e300) AS volume_m3,
             lag(one.detected_at) OVER w AS prev
      FROM one JOIN cameras c ON c.id = one.camera_id AND c.polygon_id IS NOT NULL LEFT JOIN v ON v.event_id = one.id
      WINDOW w AS (PARTITION BY one.vehicle_id, c.polygon_id ORDER BY one.detected_at, one.id)),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR detected_at > prev + INTERVAL 3 HOURS THEN 1 ELSE 0 END)
                  OVER (PARTITION BY vehicle_id, polygon_id ORDER BY detected_at, id ROWS UNBOUNDED PRECEDING) AS chain
      FROM e),
n AS (SELECT *, row_number() OVER (PARTITION BY vehicle_id, polygon_id, chain ORDER BY detected_at, id) AS place FROM s)
SELECT a.id AS entry_event_id, a.vehicle_id, a.polygon_id, a.detected_at AS entry_at, b.id AS exit_event_id,
       b.detected_at AS exit_at, a.volume_m3 AS entry_volume_m3, b.volume_m3 AS exit_volume_m3
FROM n a LEFT JOIN n b ON b.vehicle_id = a.vehicle_id AND b.polygon_id = a.polygon_id AND b.chain = a.chain
  AND b.place = a.place + 1
WHERE a.place % 2 = 1
"""

PHOTO_CLEANUP_LIST_SQL = """
WITH e AS (SELECT 'lpr' AS kind, id, photo_url, detected_at, created_at FROM lpr_events
           UNION ALL SELECT 'volume', id, photo_url, detected_at, created_at FROM volume_events),
n AS (SELECT 'lpr' AS kind, entry_lpr_event_id AS id FROM trips UNION SELECT 'lpr', exit_lpr_event_id FROM trips
      UNION SELECT 'volume', entry_volume_event_id FROM trips UNION SELECT 'volume', exit_volume_event_id FROM trips)
SELECT e.photo_url, count(DISTINCT (e.kind, e.id)) AS events, max(e.detected_at) AS last_detected_at
FROM e LEFT JOIN n ON n.kind = e.kind AND n.id = e.id
WHERE e.photo_url IS NOT NULL GROUP BY e.photo_url
HAVING count(n.id) = 0 AND max(e.detected_at) < (SELECT max(created_at) FROM e) - INTERVAL 720 HOURS
"""
