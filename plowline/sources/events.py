"""Camera event logs: collapsing repeated deliveries.

Gate cameras deliver some plate reads and load measurements more than once:
exact copies, or the same event received again later with a new
``created_at``.  Copies of an event agree in everything but ``created_at``, so
the earliest-received copy stands for the event.

Deduplication is one hash aggregate keyed by event id with a ``min`` over a
struct led by ``created_at``; copies are combined map-side before the shuffle,
and no group can be large because an id only repeats a few times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def earliest_copies(events: DataFrame, with_copies: bool = False) -> DataFrame:
    """One row per event id holding its earliest-received copy; optionally ``copies``."""
    others = [c for c in events.columns if c not in ("id", "created_at")]
    first = F.min(F.struct("created_at", *others)).alias("_first")
    aggs = [first]
    if with_copies:
        aggs.append(F.count(F.lit(1)).alias("copies"))
    out = events.groupBy("id").agg(*aggs)
    cols = [F.col("id")] + [F.col(f"_first.{c}").alias(c) for c in events.columns if c != "id"]
    if with_copies:
        cols.append(F.col("copies"))
    return out.select(*cols)


def lpr_events_dedup(lpr_events: DataFrame) -> DataFrame:
    """One row per plate read (earliest copy, plate text exactly as read) with ``copies``."""
    return earliest_copies(lpr_events, with_copies=True).select(
        "id", "camera_id", "plate_number", "confidence", "detected_at", "photo_url",
        "created_at", "copies")


def volume_events_dedup(volume_events: DataFrame) -> DataFrame:
    """One row per load measurement (earliest copy) with ``copies``."""
    return earliest_copies(volume_events, with_copies=True).select(
        "id", "camera_id", "volume_m3", "detected_at", "photo_url", "created_at", "copies")


# Reference SQL (DuckDB) stating what deduplication returns; tests compare with it.

LPR_EVENTS_DEDUP_SQL = """
SELECT id, camera_id, plate_number, confidence, detected_at, photo_url, created_at, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at) AS rn,
         count(*) OVER (PARTITION BY id) AS copies
  FROM lpr_events) WHERE rn = 1
"""

VOLUME_EVENTS_DEDUP_SQL = """
SELECT id, camera_id, volume_m3, detected_at, photo_url, created_at, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at) AS rn,
         count(*) OVER (PARTITION BY id) AS copies
  FROM volume_events) WHERE rn = 1
"""
