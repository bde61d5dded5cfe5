"""Structured Streaming jobs over trips and plate reads arriving continuously.

Each function takes a streaming DataFrame (``spark.readStream``) with the
declared schema of its table and starts a query with a checkpoint location
(progress and operator state), returning the ``StreamingQuery``.  Results
land in stored tables that survive restarts:

* ``trip_daily_stream`` and ``violation_hourly_stream`` aggregate each
  micro-batch and merge it into a stored day-partitioned table, committing the
  batch id with the data, so a replayed batch is skipped and no row is dropped
  for lateness however late it arrives.
* ``lpr_reads_dedup_stream`` writes the earliest-received copy of every plate
  read once.  Copies of a read name the same moment of detection, so each
  micro-batch is checked against the written reads of its own days, which finds
  a copy however late it comes.
* ``camera_hourly_reads_stream`` writes the reads in the same way and adds those
  that are new to the stored hourly counts.
* ``gate_passes_stream`` joins two streams, plate reads and load measurements,
  and writes each read's earliest match once both sides have arrived, whichever
  comes first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import Future

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from plowline.functions.measures import is_violation
from plowline.operators.rollups import trip_daily
from plowline.sources.events import earliest_copies
from plowline.sources.rollup_store import RollupStore
from plowline.sources.schemas import SCHEMAS
from plowline.sources.tables import Tables
from plowline.streaming.stores import merge_into

TRIP_DAILY_KEYS = ["bucket", "contractor_id", "created_by_org_id", "cleaning_area_id", "driver_id",
                   "vehicle_id", "polygon_id"]

VIOLATION_HOURLY_SCHEMA = T.StructType([
    T.StructField("hour", T.TimestampType()),
    T.StructField("violation_type", T.StringType()),
    T.StructField("violations", T.LongType()),
])

CAMERA_HOURLY_SCHEMA = T.StructType([
    T.StructField("camera_id", T.LongType()),
    T.StructField("hour", T.TimestampType()),
    T.StructField("reads", T.LongType()),
])

# Takes the rows of a micro-batch, the id of its query and the number of the batch.
ApplyBatch = Callable[[DataFrame, str, int], None]


def _start(stream: DataFrame, apply: ApplyBatch, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a query that hands each micro-batch to ``apply``.

    The id of a query stays the same when it is started again from its checkpoint.
    """
    query_id: Future[str] = Future()
    writer = stream.writeStream.foreachBatch(lambda batch, number: apply(batch, query_id.result(), number))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    query_id.set_result(query.id)
    return query


def trip_daily_stream(trips: DataFrame, tables: Tables, store: RollupStore, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Keep the stored ``trip_daily`` rollup current from a stream of trips.

    Each micro-batch is joined to the tickets stored by then and rolled up; its
    rows are added to the stored rows of the same days and keys.
    """
    schema = trip_daily(Tables(tables.spark, None)).schema

    def merge(batch: DataFrame, query_id: str, batch_id: int) -> None:
        rows = trip_daily(tables.reopened(), batch)
        merge_into(store, "trip_daily", schema, rows, TRIP_DAILY_KEYS, "bucket", query_id, batch_id,
                   {"total_trips": "sum", "total_volume_m3": "volume", "violation_count": "sum"})

    return _start(trips, merge, checkpoint, available_now)


def violation_hourly_stream(trips: DataFrame, store: RollupStore, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Keep hourly violation counts by type current from a stream of trips (late rows included)."""

    def merge(batch: DataFrame, query_id: str, batch_id: int) -> None:
        rows = (batch.where(is_violation("status"))
                .groupBy(F.date_trunc("hour", "entry_at").alias("hour"),
                         F.col("status").alias("violation_type"))
                .agg(F.count(F.lit(1)).alias("violations")))
        merge_into(store, "violation_hourly", VIOLATION_HOURLY_SCHEMA, rows, ["hour", "violation_type"],
                   "hour", query_id, batch_id, {"violations": "sum"})

    return _start(trips, merge, checkpoint, available_now)


def _written(spark: SparkSession, output: str, schema: T.StructType, folders: str = "") -> DataFrame:
    """The table at ``output``, or some of its partition ``folders``; empty if no micro-batch has written any row yet."""
    try:
        return spark.read.schema(schema).option("basePath", output).parquet(output + folders)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def _written_reads(spark: SparkSession, output: str, days: list[dt.date] | None = None) -> DataFrame:
    """The reads under ``output`` with the day and the micro-batch that name their folders.

    With ``days``, only the folders of those days and of reads without a time are
    listed, so the work of a micro-batch does not grow with the table's history.
    """
    schema = T.StructType([
        *SCHEMAS["lpr_events"].fields, T.StructField("detected_date", T.DateType()),
        T.StructField("batch", T.StringType())])
    if days is None:
        return _written(spark, output, schema)
    names = ",".join(["__HIVE_DEFAULT_PARTITION__", *(day.isoformat() for day in days)])
    return _written(spark, output, schema, f"/detected_date={{{names}}}")


def _append_new_reads(reads: DataFrame, output: str, batch: str) -> DataFrame:
    """Write the earliest copy of each read that no other batch has written; return what was written.

    Only the written reads of the days that occur in ``reads`` are looked
    through.  A replayed batch overwrites its own folders and never matches
    itself, so each read is written exactly once.
    """
    spark = reads.sparkSession
    day = F.to_date("detected_at")
    days = [r["day"] for r in reads.select(day.alias("day")).where("day IS NOT NULL").distinct().collect()]
    seen = _written_reads(spark, output, days).where(F.col("batch") != batch).select("id")
    (earliest_copies(reads).join(seen, "id", "left_anti")
     .select(*SCHEMAS["lpr_events"].fieldNames(), day.alias("detected_date"), F.lit(batch).alias("batch"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("detected_date", "batch").parquet(output))
    return _written_reads(spark, output, days).where(F.col("batch") == batch)


def lpr_reads_dedup_stream(reads: DataFrame, output: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Append each plate read once (its earliest-received copy) to a Parquet table at ``output``."""

    def append(batch: DataFrame, query_id: str, batch_id: int) -> None:
        _append_new_reads(batch, output, f"{query_id}-{batch_id}")

    return _start(reads, append, checkpoint, available_now)


def read_deduplicated(spark: SparkSession, output: str) -> DataFrame:
    """The reads written by :func:`lpr_reads_dedup_stream` (without its partition columns)."""
    return _written_reads(spark, output).select(*SCHEMAS["lpr_events"].fieldNames())


def camera_hourly_reads_stream(reads: DataFrame, store: RollupStore, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Keep distinct plate reads per camera and hour current, counting repeated deliveries once.

    The reads counted so far are kept in the store's folder ``counted_reads``.
    """

    def merge(batch: DataFrame, query_id: str, batch_id: int) -> None:
        new = _append_new_reads(batch, f"{store.root}/counted_reads", f"{query_id}-{batch_id}")
        rows = new.groupBy("camera_id", F.date_trunc("hour", "detected_at").alias("hour")).agg(
            F.count(F.lit(1)).alias("reads"))
        merge_into(store, "camera_hourly_reads", CAMERA_HOURLY_SCHEMA, rows, ["camera_id", "hour"],
                   "hour", query_id, batch_id, {"reads": "sum"})

    return _start(reads, merge, checkpoint, available_now)


# How long after its detection an event may be received, and how far out of order rows may arrive.
MAX_LATENESS = dt.timedelta(days=4)
ARRIVAL_DISORDER = dt.timedelta(hours=1)

GATE_MATCHES_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("camera_id", T.LongType()),
    T.StructField("plate_number", T.StringType()),
    T.StructField("read_at", T.TimestampType()),
    T.StructField("read_received", T.TimestampType()),
    T.StructField("volume_event_id", T.LongType()),
    T.StructField("volume_m3", T.DoubleType()),
    T.StructField("measured_at", T.TimestampType()),
    T.StructField("measured_received", T.TimestampType()),
    T.StructField("read_date", T.DateType()),
])


def gate_passes_stream(reads: DataFrame, measurements: DataFrame, output: str, checkpoint: str,
                       window_minutes: int = 1, available_now: bool = True) -> StreamingQuery:
    """Match plate reads with the load measurements of their camera up to ``window_minutes`` later.

    A busy gate measures many loads within the window of one read, so each
    micro-batch keeps only the earliest match of every read.  These go to a Parquet
    table at ``output``, dealt out by the hours of the reads; :func:`read_gate_passes`
    turns them into gate passes.  A micro-batch written twice changes no pass.

    Watermarks follow the time of receipt, so an event dated far ahead by a wrong
    clock does not end the wait for others.  Two events of one pass are received
    at most ``MAX_LATENESS`` and the window apart, which bounds the kept state.
    Events meet by camera and time slot, so a busy camera is spread over all tasks.
    """
    window = dt.timedelta(minutes=window_minutes)
    slot_seconds = max(60 * window_minutes, 60)
    disorder = f"{int(ARRIVAL_DISORDER.total_seconds())} seconds"

    def slot(moment: str) -> Column:
        return F.floor(F.unix_seconds(moment) / slot_seconds)

    # A window reaches from the slot of the read into the next one at most.
    left = reads.select(
        F.col("id").alias("event_id"), "camera_id", "plate_number", F.col("detected_at").alias("read_at"),
        F.col("created_at").alias("read_received"),
        F.explode(F.array(slot("detected_at"), slot("detected_at") + 1)).alias("slot"),
    ).withWatermark("read_received", disorder)
    right = measurements.select(
        F.col("id").alias("volume_event_id"), F.col("camera_id").alias("measured_by"), "volume_m3",
        F.col("detected_at").alias("measured_at"), F.col("created_at").alias("measured_received"),
        slot("detected_at").alias("measured_slot"),
    ).withWatermark("measured_received", disorder)
    apart = F.lit(MAX_LATENESS + window)
    matches = left.join(
        right,
        (F.col("camera_id") == F.col("measured_by")) & (F.col("slot") == F.col("measured_slot"))
        & F.col("measured_at").between(F.col("read_at"), F.col("read_at") + F.lit(window))
        & (F.col("measured_received") >= F.col("read_received") - apart)
        & (F.col("measured_received") <= F.col("read_received") + apart),
    )

    def append(batch: DataFrame, query_id: str, batch_id: int) -> None:
        (_earliest_matches(batch).withColumn("read_date", F.to_date("read_at")).select(*GATE_MATCHES_SCHEMA.fieldNames())
         .repartition("read_date", F.hour("read_at")).write.mode("append").partitionBy("read_date").parquet(output))

    return _start(matches, append, checkpoint, available_now)


def _earliest_matches(matches: DataFrame) -> DataFrame:
    """One row per plate read: its copy received first, with its earliest measurement.

    Taking the earliest matches of several parts first gives the same rows.
    """
    first = matches.groupBy("event_id").agg(
        F.min(F.struct("read_received", "camera_id", "plate_number", "read_at")).alias("read"),
        F.min(F.struct("measured_at", "volume_event_id", "measured_received", "volume_m3")).alias("load"))
    return first.select("event_id", "read.*", "load.*")


def read_gate_passes(spark: SparkSession, output: str) -> DataFrame:
    """One row per plate read with its earliest measurement, from :func:`gate_passes_stream`.

    Of measurements made at the same moment the smallest id is taken.  Copies of
    an event name the same camera and moment; the copy received first gives the
    plate and the volume.
    """
    return _earliest_matches(_written(spark, output, GATE_MATCHES_SCHEMA)).select(
        "event_id", "camera_id", "plate_number", "read_at", "volume_event_id", "volume_m3", "measured_at")


# Reference SQL (DuckDB): the passes after both tables have streamed in whole, for windows of one minute.
GATE_PASSES_SQL = """
WITH reads AS (
  SELECT * FROM lpr_events QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at, plate_number NULLS FIRST) = 1),
loads AS (
  SELECT * FROM volume_events QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at, volume_m3 NULLS FIRST) = 1)
SELECT r.id AS event_id, r.camera_id, r.plate_number, r.detected_at AS read_at,
       v.id AS volume_event_id, v.volume_m3, v.detected_at AS measured_at
FROM reads r JOIN loads v ON v.camera_id = r.camera_id
 AND v.detected_at BETWEEN r.detected_at AND r.detected_at + INTERVAL 1 MINUTE
QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY v.detected_at, v.id) = 1
"""
