"""Running values over a long history that no single task has to order.

A window over all rows of a busy truck or camera would put its whole history
into one task.  Here each (key, UTC day) chunk is ordered on its own, and a
summary of one row per chunk carries the value of earlier chunks forward.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def max_of_earlier(df: DataFrame, keys: list[str], at: str, tie: str, value: Column, name: str) -> DataFrame:
    """Add ``name``: the largest ``value`` among earlier rows with the same ``keys``, NULL if none.

    Rows are ordered by the timestamp ``at``, ties by ``tie``.  NULL keys are a
    group like any other.
    """
    rows = df.withColumn("_chunk", F.to_date(at)).withColumn("_value", value)
    before = Window.partitionBy(*keys, "_chunk").orderBy(at, tie).rowsBetween(Window.unboundedPreceding, -1)
    chunks = rows.groupBy(*keys, "_chunk").agg(F.max("_value").alias("_most"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.select(*[F.col(key).alias(f"_c_{key}") for key in keys], F.col("_chunk").alias("_c_chunk"),
                            F.max("_most").over(earlier).alias("_carry"))
    same = [F.col(key).eqNullSafe(F.col(f"_c_{key}")) for key in keys]
    joined = rows.withColumn("_near", F.max("_value").over(before)).join(
        carried, [*same, F.col("_chunk") == F.col("_c_chunk")], "left")
    # greatest() skips NULLs, so a missing side simply drops out.
    return joined.select(*df.columns, F.greatest("_near", "_carry").alias(name))


def session_starts(df: DataFrame, keys: list[str], at: str, tie: str, gap_us: int, name: str) -> DataFrame:
    """Add ``name``: when the row's session began; a session ends before a break longer than ``gap_us``."""
    seen = max_of_earlier(df, keys, at, tie, F.col(at), "_before")
    begins = F.col("_before").isNull() | (F.unix_micros(at) - F.unix_micros("_before") > F.lit(gap_us))
    marked = seen.withColumn("_begin", F.when(begins, F.col(at)))
    found = max_of_earlier(marked, keys, at, tie, F.col("_begin"), "_last_begin")
    return found.select(*df.columns, F.coalesce("_begin", "_last_begin").alias(name))
