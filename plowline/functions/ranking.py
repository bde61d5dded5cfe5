"""Leaderboards, shares and exact ranks.

``top_k`` is an ``ORDER BY ... LIMIT k``: Spark plans it as a per-partition
top-k followed by one small merge (``TakeOrderedAndProject``), so no full sort
and no shuffle of the input happens.  Ties are broken by id ascending with
NULL last, so results never depend on partitioning.

``with_share`` and ``with_max_ratio`` divide by a total over all rows of a frame.
They are used only on frames already reduced to a bounded number of rows (a
top-k, or one row per dimension member), where a single-partition window is
cheap.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def whole() -> Window:
    """A window over every row of a (small) frame."""
    return Window.partitionBy()


def top_k(df: DataFrame, measure: str, key: str, k: int) -> DataFrame:
    """The ``k`` rows with the highest ``measure``; ties by ``key`` ascending, NULL last."""
    return df.orderBy(F.desc(measure), F.asc_nulls_last(key)).limit(k)


def with_share(df: DataFrame, measure: str, name: str = "share") -> DataFrame:
    """Add ``measure / sum(measure)`` over the frame's rows (0 when the sum is 0)."""
    total = F.sum(measure).over(whole())
    return df.withColumn(name, F.when(total > 0, F.col(measure) / total).otherwise(F.lit(0.0)))


def with_max_ratio(df: DataFrame, measure: str, name: str) -> DataFrame:
    """Add ``measure / max(measure)`` over the frame's rows (0 when the max is 0)."""
    top = F.max(measure).over(whole())
    return df.withColumn(name, F.when(top > 0, F.col(measure) / top).otherwise(F.lit(0.0)))


def disc_rank(n: Column, q: float) -> Column:
    """``ceil(q * n)`` computed exactly in integers (the rank of a discrete percentile)."""
    frac = Fraction(str(q))
    return ((n * F.lit(frac.numerator) + F.lit(frac.denominator - 1))
            / F.lit(frac.denominator)).cast("long")


def percentile_disc(df: DataFrame, keys: list[str], value: str, q: float,
                    bucket_width: float = 1_000_000) -> DataFrame:
    """Exact discrete percentile of a numeric column per group.

    Returns ``keys..., n, total, <value>``: the group's row count, the exact
    sum of its values (a DECIMAL(38, 0); of use for integers only), and the value at rank ``ceil(q * n)``
    of its ascending values (an occurring value, not interpolated).

    Spark's ``percentile_disc`` keeps every distinct value of a group in one
    aggregation buffer, which cannot hold a group the size of a third of the
    data.  This runs two bounded passes instead:

    1. count rows per (group, value bucket of ``bucket_width``) - a small
       histogram - and locate the bucket holding the target rank with a
       running sum over each group's buckets;
    2. keep only the rows in that bucket, count them per distinct value and
       pick the value where the running count reaches the rank.

    Only the histogram and one bucket per group are ever ordered, and equal
    values are collapsed before any ordering.
    """
    bucket = F.floor(F.col(value) / F.lit(bucket_width)).cast("long")
    hist = df.groupBy(*keys, bucket.alias("_b")).agg(
        F.count(F.lit(1)).alias("_c"), F.sum(F.col(value).try_cast("decimal(38,0)")).alias("_s"))
    by_group = Window.partitionBy(*keys)
    cum = F.sum("_c").over(by_group.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0))
    located = (
        hist.withColumn("_cum", cum)
        .withColumn("_n", F.sum("_c").over(by_group))
        .withColumn("_t", F.sum("_s").over(by_group))
        .withColumn("_r", disc_rank(F.col("_n"), q))
        .where((F.col("_cum") - F.col("_c") < F.col("_r")) & (F.col("_r") <= F.col("_cum")))
        .select(*keys, "_b", "_n", "_t", (F.col("_r") - F.col("_cum") + F.col("_c")).alias("_rb"))
    )
    renamed = located.select(*[F.col(k).alias(f"_g{i}") for i, k in enumerate(keys)],
                             F.col("_b").alias("_tb"), "_n", "_t", "_rb")
    cond = [F.col(k).eqNullSafe(F.col(f"_g{i}")) for i, k in enumerate(keys)]
    inside = (
        df.select(*keys, F.col(value), bucket.alias("_b"))
        .join(renamed, cond + [F.col("_b") == F.col("_tb")], "inner")
        .select(*keys, "_n", "_t", "_rb", F.col(value))
    )
    per_value = inside.groupBy(*keys, "_n", "_t", "_rb", value).agg(F.count(F.lit(1)).alias("_vc"))
    vcum = F.sum("_vc").over(Window.partitionBy(*keys).orderBy(value)
                             .rowsBetween(Window.unboundedPreceding, 0))
    return (
        per_value.withColumn("_vcum", vcum)
        .where((F.col("_vcum") - F.col("_vc") < F.col("_rb")) & (F.col("_rb") <= F.col("_vcum")))
        .select(*keys, F.col("_n").alias("n"), F.col("_t").alias("total"), F.col(value))
    )
