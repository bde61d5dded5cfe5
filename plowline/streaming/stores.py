"""Exactly-once merging of streaming micro-batches into stored day-partitioned tables.

Streaming jobs write through ``foreachBatch``.  Each micro-batch touches a few
days of a stored table; those days are read, merged with the batch's rows,
written as a new version and committed in one manifest file together with the
ids of the query and the micro-batch (see
:class:`plowline.sources.rollup_store.RollupStore`).  After a stop, Structured
Streaming replays the last uncommitted micro-batch with the same ids; a batch
that the table already holds is skipped, so each input row is counted exactly
once.  Several queries may add to one store, also to the same table, as long as
they do not write it at the same time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plowline.functions.measures import units_to_volume, volume_units
from plowline.sources.rollup_store import RollupStore


def merge_into(store: RollupStore, table: str, schema: T.StructType, batch: DataFrame,
               keys: list[str], time_col: str, query_id: str, batch_id: int, additive: dict[str, str],
               ) -> None:
    """Merge ``batch`` rows into ``table`` for the days they touch, once per query and ``batch_id``.

    ``additive`` maps each measure column to how it combines with the stored
    value: ``"sum"`` (counts), ``"volume"`` (volumes summed in fixed point) or
    ``"replace"`` (the batch value wins, for rows that already hold a total).
    Every day the batch touches keeps at least the batch's own rows, so the
    written days are exactly the touched days.
    """
    last = store.last_batch(table, query_id)
    if last is not None and batch_id <= last:
        return
    batch = batch.persist()
    try:
        days = [r["d"] for r in batch.select(F.to_date(time_col).alias("d")).distinct().collect()]
        if not days:
            store.commit([(table, None, None)], query_id=query_id, batch_id=batch_id)
            return
        stored = store.read(table, schema, days).withColumn("_new", F.lit(False))
        incoming = batch.select(*schema.fieldNames()).withColumn("_new", F.lit(True))
        both = stored.unionByName(incoming)
        aggs = []
        for name, how in additive.items():
            if how == "sum":
                aggs.append(F.sum(name).cast(schema[name].dataType).alias(name))
            elif how == "volume":
                aggs.append(units_to_volume(F.sum(volume_units(name))).alias(name))
            else:
                latest = F.max_by(F.col(name), F.col("_new").cast("int"))
                aggs.append(latest.cast(schema[name].dataType).alias(name))
        merged = both.groupBy(*keys).agg(*aggs).select(*schema.fieldNames())
        version, written = store._write_days(table, merged, time_col, days=days)
        store.commit([(table, day, version) for day in written], query_id=query_id, batch_id=batch_id)
    finally:
        batch.unpersist()
