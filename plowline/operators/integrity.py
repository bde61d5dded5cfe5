"""Data-quality checks on references between tables and on camera readings.

Reference checks unpivot the referencing columns into (column, value) rows
and count them per distinct value before looking the values up, so a hot
value (one camera seeing a tenth of all trips) is combined map-side and
reaches the lookup join as a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plowline.functions.plates import normalize_plate
from plowline.sources.events import earliest_copies
from plowline.sources.tables import Tables

# Referencing column -> referenced table, in report order.
REFERENCES = (
    ("trips.ticket_id", "tickets"),
    ("trips.driver_id", "drivers"),
    ("trips.vehicle_id", "vehicles"),
    ("trips.camera_id", "cameras"),
    ("trips.polygon_id", "polygons"),
    ("trips.entry_lpr_event_id", "lpr_events"),
    ("trips.exit_lpr_event_id", "lpr_events"),
    ("trips.entry_volume_event_id", "volume_events"),
    ("trips.exit_volume_event_id", "volume_events"),
    ("tickets.contractor_id", "organizations"),
    ("tickets.cleaning_area_id", "cleaning_areas"),
)


def _unpivot(df: DataFrame, table: str, refs) -> DataFrame:
    pairs = [(name, target) for name, target in refs if name.startswith(table + ".")]
    entries = F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.lit(target).alias("target"),
                 F.col(name.split(".", 1)[1]).alias("value"))
        for name, target in pairs])
    return (df.select(F.explode(entries).alias("r")).select("r.*")
            .where(F.col("value").isNotNull()))


def reference_integrity(tables: Tables) -> DataFrame:
    """Per foreign-key column of trips and tickets: non-NULL values and values matching no row."""
    refs = _unpivot(tables["trips"], "trips", REFERENCES).unionByName(
        _unpivot(tables["tickets"], "tickets", REFERENCES))
    per_value = refs.groupBy("column_name", "target", "value").agg(F.count(F.lit(1)).alias("n"))
    targets = None
    for name in sorted({t for _, t in REFERENCES}):
        ids = tables[name].select(F.lit(name).alias("t_name"), F.col("id").alias("t_id")).distinct()
        targets = ids if targets is None else targets.unionByName(ids)
    looked_up = per_value.join(
        targets, (per_value["target"] == targets["t_name"]) & (per_value["value"] == targets["t_id"]),
        "left")
    counts = looked_up.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("non_null"),
        F.coalesce(F.sum(F.when(F.col("t_id").isNull(), F.col("n"))), F.lit(0)).cast("long")
        .alias("dangling"))
    spark = tables.spark
    names = spark.createDataFrame([(name,) for name, _ in REFERENCES], "column_name string")
    return names.join(counts, "column_name", "left").select(
        "column_name", F.coalesce("non_null", F.lit(0)).cast("long").alias("non_null"),
        F.coalesce("dangling", F.lit(0)).cast("long").alias("dangling"))


EVENT_REFS = (
    ("missing_entry_lpr", "entry_lpr_event_id", "lpr"),
    ("missing_exit_lpr", "exit_lpr_event_id", "lpr"),
    ("missing_entry_volume", "entry_volume_event_id", "volume"),
    ("missing_exit_volume", "exit_volume_event_id", "volume"),
)


def trip_event_integrity(tables: Tables) -> DataFrame:
    """Trips with at least one non-NULL camera-event reference that matches no event."""
    entries = F.array(*[
        F.struct(F.lit(flag).alias("flag"), F.lit(kind).alias("kind"), F.col(col).alias("ref"))
        for flag, col, kind in EVENT_REFS])
    refs = (tables["trips"].select(F.col("id").alias("trip_id"), F.explode(entries).alias("r"))
            .select("trip_id", "r.*").where(F.col("ref").isNotNull()))
    known = (tables["lpr_events"].select(F.lit("lpr").alias("e_kind"), F.col("id").alias("e_id"))
             .unionByName(tables["volume_events"].select(F.lit("volume").alias("e_kind"),
                                                         F.col("id").alias("e_id")))
             .distinct())
    dangling = refs.join(known, (refs["kind"] == known["e_kind"]) & (refs["ref"] == known["e_id"]),
                         "left_anti")
    return dangling.groupBy("trip_id").agg(*[
        F.bool_or(F.col("flag") == F.lit(flag)).alias(flag) for flag, _, _ in EVENT_REFS])


def plate_mismatch_check(tables: Tables) -> DataFrame:
    """Trips whose entry plate read, normalized, differs from their vehicle's registered plate."""
    reads = earliest_copies(tables["lpr_events"]).where(F.col("plate_number").isNotNull()).select(
        F.col("id").alias("read_id"), F.col("plate_number").alias("read_plate"))
    vehicles = tables["vehicles"].where(F.col("plate_number").isNotNull()).select(
        F.col("id").alias("v_id"), F.col("plate_number").alias("registered_plate"))
    trips = tables["trips"].where(F.col("entry_lpr_event_id").isNotNull()
                                  & F.col("vehicle_id").isNotNull())
    joined = (trips.join(reads, trips["entry_lpr_event_id"] == reads["read_id"], "inner")
              .join(vehicles, trips["vehicle_id"] == vehicles["v_id"], "inner"))
    return joined.where(normalize_plate("registered_plate") != normalize_plate("read_plate")).select(
        F.col("id").alias("trip_id"), "vehicle_id", "registered_plate", "read_plate", "status")


def trip_site_mismatch(tables: Tables) -> DataFrame:
    """Trips recorded at a disposal site other than the site of the camera that saw them."""
    cams = tables["cameras"].where(F.col("polygon_id").isNotNull()).select(
        F.col("id").alias("cam_id"), F.col("polygon_id").alias("camera_polygon_id"))
    trips = tables["trips"].where(F.col("polygon_id").isNotNull() & F.col("camera_id").isNotNull())
    joined = trips.join(cams, trips["camera_id"] == cams["cam_id"], "inner")
    return joined.where(F.col("polygon_id") != F.col("camera_polygon_id")).select(
        F.col("id").alias("trip_id"), "camera_id", F.col("polygon_id").alias("trip_polygon_id"),
        "camera_polygon_id", "entry_at")


def plate_register(tables: Tables) -> DataFrame:
    """Registered plates by normalized form: how many vehicles have it, and which one if only one does."""
    vehicles = tables["vehicles"].where(F.col("plate_number").isNotNull())
    counted = vehicles.groupBy(normalize_plate("plate_number").alias("reg_key")).agg(
        F.count(F.lit(1)).alias("matches"), F.min("id").alias("only_id"))
    return counted.select("reg_key", "matches", F.when(F.col("matches") == 1, F.col("only_id")).alias("reg_vehicle"))


def registered_reads(tables: Tables) -> DataFrame:
    """Each plate read with a plate: the vehicles that share it, the one if it is unique, and when it was seen.

    Vehicles are reduced to one row per normalized plate before the lookup, so
    the join never multiplies reads.
    """
    reads = earliest_copies(tables["lpr_events"]).where(F.col("plate_number").isNotNull()).select(
        F.col("id").alias("event_id"), "camera_id", "plate_number", "detected_at",
        normalize_plate("plate_number").alias("plate_key"))
    register = plate_register(tables)
    return reads.join(register, reads["plate_key"] == register["reg_key"], "left").select(
        "event_id", "camera_id", "plate_number", F.coalesce("matches", F.lit(0)).cast("long").alias("matches"),
        F.col("reg_vehicle").alias("vehicle_id"), "detected_at")


def vehicle_plate_register_match(tables: Tables) -> DataFrame:
    """Link each plate read to registered vehicles by normalized plate.

    ``matches`` is the number of vehicles sharing the read's normalized plate;
    ``vehicle_id`` is set only when exactly one does.
    """
    return registered_reads(tables).drop("detected_at")


def camera_direction_balance(tables: Tables) -> DataFrame:
    """Per gate camera and UTC day: plate reads used as trip entries, as exits, or by no trip.

    ``wrong_direction`` counts reads used against the camera's configured
    direction (exit reads at an ENTRY camera, entry reads at an EXIT camera);
    a camera set to BOTH has none.  Reads are distinct event ids (repeated
    deliveries count once).  Trip references are reduced to distinct
    (event id, leg) pairs before the join, so each read meets at most two rows.
    """
    reads = (tables["lpr_events"].select("id", "camera_id", F.to_date("detected_at").alias("day"))
             .distinct())
    legs = F.array(F.struct(F.col("entry_lpr_event_id").alias("ref"), F.lit(True).alias("entry")),
                   F.struct(F.col("exit_lpr_event_id").alias("ref"), F.lit(False).alias("entry")))
    uses = (tables["trips"].select(F.explode(legs).alias("u")).select("u.*")
            .where(F.col("ref").isNotNull())
            .groupBy("ref").agg(F.bool_or("entry").alias("as_entry"),
                                F.bool_or(~F.col("entry")).alias("as_exit")))
    marked = reads.join(uses, reads["id"] == uses["ref"], "left")
    per = marked.groupBy("camera_id", "day").agg(
        F.count_distinct("id").alias("reads"),
        F.count_distinct(F.when(F.col("as_entry"), F.col("id"))).alias("entry_reads"),
        F.count_distinct(F.when(F.col("as_exit"), F.col("id"))).alias("exit_reads"),
        F.count_distinct(F.when(F.col("ref").isNull(), F.col("id"))).alias("unused_reads"))
    cams = tables["cameras"].select(F.col("id").alias("cam_id"), "direction")
    wrong = (F.when(F.col("direction") == "ENTRY", F.col("exit_reads"))
             .when(F.col("direction") == "EXIT", F.col("entry_reads")).otherwise(F.lit(0)))
    return per.join(cams, per["camera_id"] == cams["cam_id"], "inner").select(
        "camera_id", "day", "direction", "reads", "entry_reads", "exit_reads", "unused_reads",
        wrong.cast("long").alias("wrong_direction"))


# Reference SQL (DuckDB) stating what each report returns; tests compare the reports with it.

def _reference_check(column: str, target: str, table: str) -> str:
    name = column.split(".", 1)[1]
    return (f"SELECT '{column}' AS column_name, count(s.{name}) AS non_null, "
            f"count(s.{name}) FILTER (WHERE s.{name} NOT IN (SELECT id FROM {target} WHERE id IS NOT NULL)) "
            f"AS dangling FROM {table} s")


REFERENCE_INTEGRITY_SQL = "\nUNION ALL\n".join(
    _reference_check(column, target, column.split(".", 1)[0]) for column, target in REFERENCES)

TRIP_EVENT_INTEGRITY_SQL = """
WITH f AS (
  SELECT id AS trip_id,
         entry_lpr_event_id IS NOT NULL AND entry_lpr_event_id NOT IN (SELECT id FROM lpr_events)
           AS missing_entry_lpr,
         exit_lpr_event_id IS NOT NULL AND exit_lpr_event_id NOT IN (SELECT id FROM lpr_events)
           AS missing_exit_lpr,
         entry_volume_event_id IS NOT NULL AND entry_volume_event_id NOT IN (SELECT id FROM volume_events)
           AS missing_entry_volume,
         exit_volume_event_id IS NOT NULL AND exit_volume_event_id NOT IN (SELECT id FROM volume_events)
           AS missing_exit_volume
  FROM trips
)
SELECT * FROM f WHERE missing_entry_lpr OR missing_exit_lpr OR missing_entry_volume OR missing_exit_volume
"""

# Plate comparison key in DuckDB: upper-case, white space removed, look-alike Cyrillic to Latin.
_PLATE_KEY = ("translate(regexp_replace(upper({c}), '\\s+', '', 'g'), "
              "'АВСЕНКМОРТХУ', 'ABCEHKMOPTXY')")

PLATE_MISMATCH_CHECK_SQL = f"""
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at) AS rn
                          FROM lpr_events) WHERE rn = 1 AND plate_number IS NOT NULL)
SELECT t.id AS trip_id, t.vehicle_id, v.plate_number AS registered_plate, r.plate_number AS read_plate,
       t.status
FROM trips t JOIN r ON r.id = t.entry_lpr_event_id JOIN vehicles v ON v.id = t.vehicle_id
WHERE v.plate_number IS NOT NULL
  AND {_PLATE_KEY.format(c='v.plate_number')} <> {_PLATE_KEY.format(c='r.plate_number')}
"""

TRIP_SITE_MISMATCH_SQL = """
SELECT t.id AS trip_id, t.camera_id, t.polygon_id AS trip_polygon_id, c.polygon_id AS camera_polygon_id,
       t.entry_at
FROM trips t JOIN cameras c ON c.id = t.camera_id
WHERE t.polygon_id IS NOT NULL AND c.polygon_id IS NOT NULL AND t.polygon_id <> c.polygon_id
"""

VEHICLE_PLATE_REGISTER_MATCH_SQL = f"""
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at) AS rn
                          FROM lpr_events) WHERE rn = 1 AND plate_number IS NOT NULL),
v AS (SELECT id, {_PLATE_KEY.format(c='plate_number')} AS k FROM vehicles WHERE plate_number IS NOT NULL),
m AS (SELECT r.id, count(v.id) AS matches, min(v.id) AS only_id
      FROM r LEFT JOIN v ON v.k = {_PLATE_KEY.format(c='r.plate_number')} GROUP BY r.id)
SELECT r.id AS event_id, r.camera_id, r.plate_number, m.matches,
       CASE WHEN m.matches = 1 THEN m.only_id END AS vehicle_id
FROM r JOIN m ON m.id = r.id
"""

CAMERA_DIRECTION_BALANCE_SQL = """
WITH r AS (SELECT DISTINCT id, camera_id, CAST(detected_at AS DATE) AS day FROM lpr_events),
u AS (
  SELECT ref, bool_or(is_entry) AS as_entry, bool_or(NOT is_entry) AS as_exit FROM (
    SELECT entry_lpr_event_id AS ref, TRUE AS is_entry FROM trips WHERE entry_lpr_event_id IS NOT NULL
    UNION ALL
    SELECT exit_lpr_event_id, FALSE FROM trips WHERE exit_lpr_event_id IS NOT NULL) GROUP BY ref
),
p AS (
  SELECT r.camera_id, r.day, count(DISTINCT r.id) AS reads,
         count(DISTINCT CASE WHEN u.as_entry THEN r.id END) AS entry_reads,
         count(DISTINCT CASE WHEN u.as_exit THEN r.id END) AS exit_reads,
         count(DISTINCT CASE WHEN u.ref IS NULL THEN r.id END) AS unused_reads
  FROM r LEFT JOIN u ON u.ref = r.id GROUP BY 1, 2
)
SELECT p.camera_id, p.day, c.direction, p.reads, p.entry_reads, p.exit_reads, p.unused_reads,
       CAST(CASE WHEN c.direction = 'ENTRY' THEN p.exit_reads WHEN c.direction = 'EXIT' THEN p.entry_reads
                 ELSE 0 END AS BIGINT) AS wrong_direction
FROM p JOIN cameras c ON c.id = p.camera_id
"""
