"""Work shifts of trucks: trips grouped into sessions separated by long breaks.

A trip starts a new shift when its entry is more than ``gap`` after the
latest end of every earlier trip of the same vehicle (the end of a trip is the
later of entry and exit).  Because a new shift starts only after a break longer
than ``gap``, the latest end of all earlier trips equals the latest end within
the current shift, so the rule needs only a running maximum.

Running maxima are computed in two levels so that no single task orders all
trips of a busy vehicle: each (vehicle, UTC day) chunk is ordered on its own,
and a small per-chunk summary carries the maximum of earlier chunks forward.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plowline.functions.measures import volume_sum
from plowline.sources.tables import Tables


def _running_max_before(df: DataFrame, value: str, name: str) -> DataFrame:
    """Add ``name``: max of ``value`` over the vehicle's earlier rows (by ``_ord``), NULL if none."""
    in_chunk = Window.partitionBy("vehicle_id", "_chunk").orderBy("_ord").rowsBetween(
        Window.unboundedPreceding, -1)
    local = df.withColumn("_local", F.max(value).over(in_chunk))
    chunks = df.groupBy("vehicle_id", "_chunk").agg(F.max(value).alias("_chunk_max"))
    earlier = Window.partitionBy("vehicle_id").orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = chunks.select(F.col("vehicle_id").alias("_cv"), F.col("_chunk").alias("_cc"),
                          F.max("_chunk_max").over(earlier).alias("_carry"))
    joined = local.join(carry, (local["vehicle_id"] == carry["_cv"]) & (local["_chunk"] == carry["_cc"]),
                        "left")
    # greatest() skips NULLs, so a missing side simply drops out.
    return joined.withColumn(name, F.greatest("_local", "_carry")).drop("_local", "_cv", "_cc", "_carry")


def vehicle_shift_sessions(tables: Tables, gap_minutes: float = 120.0) -> DataFrame:
    """One row per shift of each non-NULL vehicle: start, end, trips and hauled volume."""
    trips = tables["trips"].where(F.col("vehicle_id").isNotNull()).select(
        "vehicle_id", "id", "entry_at", "detected_volume_entry",
        F.greatest(F.col("entry_at"), F.coalesce("exit_at", "entry_at")).alias("_end"))
    trips = trips.withColumn("_chunk", F.to_date("entry_at")).withColumn(
        "_ord", F.struct("entry_at", "id"))
    with_prev = _running_max_before(trips, "_end", "_prev_end")
    gap_us = F.lit(int(gap_minutes * 60_000_000))
    starts = with_prev.withColumn(
        "_start_mark",
        F.when(F.col("_prev_end").isNull()
               | (F.unix_micros("entry_at") > F.unix_micros("_prev_end") + gap_us),
               F.col("entry_at")))
    # The shift of a trip begins at the latest shift start at or before it.
    at_or_before = _running_max_before(starts, "_start_mark", "_start_before")
    shifts = at_or_before.withColumn("shift_start",
                                     F.coalesce(F.col("_start_mark"), F.col("_start_before")))
    return shifts.groupBy("vehicle_id", "shift_start").agg(
        F.max("_end").alias("shift_end"), F.count(F.lit(1)).alias("trips"),
        volume_sum().alias("volume_m3"))


# Reference SQL (DuckDB) stating what the shifts are; tests compare the job with it.

VEHICLE_SHIFT_SESSIONS_SQL = """
WITH t AS (
  SELECT vehicle_id, id, entry_at, detected_volume_entry,
         greatest(entry_at, coalesce(exit_at, entry_at)) AS end_at
  FROM trips WHERE vehicle_id IS NOT NULL
),
p AS (
  SELECT *, max(end_at) OVER (PARTITION BY vehicle_id ORDER BY entry_at, id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM t
),
s AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR epoch_us(entry_at) > epoch_us(prev_end) + 7200000000
                     THEN 1 ELSE 0 END)
              OVER (PARTITION BY vehicle_id ORDER BY entry_at, id ROWS UNBOUNDED PRECEDING) AS shift_no
  FROM p
)
SELECT vehicle_id, min(entry_at) AS shift_start, max(end_at) AS shift_end, count(*) AS trips,
       {VOL_SUM} AS volume_m3
FROM s GROUP BY vehicle_id, shift_no
"""
