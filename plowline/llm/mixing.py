"""Mix sources to target weights by choosing whole documents.

Each source has a target number of words, so each of its documents should be
taken ``target / size of the source`` times.  The whole part is taken as it is.
The fractional part becomes 0 or 1 by pivotal rounding: two documents trade
probability, by a random one of two moves that keep the expected words of the
pair, until one of them is settled; the other goes on to the next trade.  A
group of documents so ends with one unsettled document at most, and those of
all groups are rounded again, level by level, until a source has one left.  The
words taken from a source differ from its target by less than one document.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plowline.sources.shared_folder import kept

GROUP_ROWS = 4096
MAX_REPEATS = 3
_SETTLED = 1e-9


def source_targets(sizes: DataFrame, weights: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source``, ``source_docs``, ``source_size`` and ``target`` of each source.

    The targets add up to the size of the corpus and follow the weights
    (``source``, ``weight``), but none is above ``max_repeats`` times the size
    of its source; what that cuts off is shared among the others by weight
    again.  Sources missing from ``weights`` have weight 0.
    """
    totals = sizes.groupBy("source").agg(
        F.count("*").alias("source_docs"), F.sum("size").alias("source_size")
    )
    given = weights.select(F.col("source").alias("weighted"), "weight")
    table = kept(
        totals.join(given, F.col("source").eqNullSafe(F.col("weighted")), "left")
        .drop("weighted").na.fill(0, ["weight"])
        .withColumn("limit", (max_repeats * F.col("source_size")).cast("double"))
    )
    whole = float(table.agg(F.sum("source_size")).first()[0] or 0)
    share, free = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(share) >= F.col("limit")
        row = table.agg(
            F.sum(F.when(full, F.col("limit")).otherwise(0.0)).alias("spent"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight").cast("double"))).alias("weight"),
            F.sum(F.when(full, 0).otherwise(1)).alias("free"),
        ).first()
        if not row.free or not row.weight or row.free == free:
            break
        share, free = (whole - row.spent) / row.weight, row.free
    return table.withColumn("target", F.least(F.col("weight") * F.lit(share), F.col("limit"))).drop("limit", "weight")


def _pivot(sizes: np.ndarray, chances: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Settle all but one of the chances, keeping ``sum(sizes * chances)``."""
    settled = chances.copy()
    held = -1
    for place in range(len(sizes)):
        if not _SETTLED < settled[place] < 1 - _SETTLED:
            continue
        if held < 0:
            held = place
            continue
        p, q, ratio = settled[held], settled[place], sizes[place] / sizes[held]
        up, down = min(1 - p, q * ratio), min(p, (1 - q) * ratio)
        if draws[place] * (up + down) < down:
            p, q = p + up, q - up / ratio
        else:
            p, q = p - down, q + down / ratio
        settled[held], settled[place] = p, q
        if not _SETTLED < p < 1 - _SETTLED:
            held = place
    return np.where(settled < _SETTLED, 0.0, np.where(settled > 1 - _SETTLED, 1.0, settled))


def _level(last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def settle(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["draw", "doc_id", "size"], ignore_index=True)
        draws = group["draw"].to_numpy()
        group["chance"] = _pivot(group["size"].to_numpy(np.float64), group["chance"].to_numpy(), np.roll(draws, 1))
        if last:
            group["chance"] = (group["draw"] < group["chance"]).where(
                group["chance"].between(0, 1, inclusive="neither"), group["chance"]
            ).astype(float)
        return group

    return settle


def _random(seed: int, *columns: str) -> Column:
    """A number in [0, 1) that depends on the seed and the columns only."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 40)) / F.lit(float(1 << 40))


def mix_sources(
    sizes: DataFrame, weights: DataFrame, max_repeats: int = MAX_REPEATS, seed: int = 0
) -> DataFrame:
    """One row per document of ``sizes`` (``doc_id``, ``source``, ``size``) with
    ``source_size``, ``target``, ``copies`` and ``taken`` (copies times size).

    The result depends on the rows and the seed only, not on how they are
    partitioned.  Documents of size 0 or null are taken no times.  Repeated
    rows are documents of their own.  A null source is a source.
    """
    sizes = sizes.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"),
        F.coalesce(F.col("size").cast("long"), F.lit(0)).alias("size"),
    )
    targets = source_targets(sizes, weights, max_repeats).withColumnRenamed("source", "target_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (
        sizes.join(targets, F.col("source").eqNullSafe(F.col("target_source"))).drop("target_source")
        .withColumn("whole", F.when(F.col("size") > 0, F.floor(rate)).otherwise(0))
        .withColumn("chance", F.when(F.col("size") > 0, rate - F.floor(rate)).otherwise(0.0))
    )
    groups = F.ceil(F.col("source_docs") / GROUP_ROWS)
    most = targets.agg(F.max("source_docs")).first()[0] or 0
    done, level = [], 0
    while True:
        level += 1
        last = most <= GROUP_ROWS
        keyed = rows.withColumns({
            "draw": _random(seed + level, "doc_id", "size"),
            "part": F.pmod(F.xxhash64(F.lit(-level), F.lit(seed), "doc_id"), groups),
        })
        rows = kept(keyed.groupBy("source", "part").applyInPandas(_level(last), keyed.schema).drop("draw", "part"))
        if last:
            done.append(rows)
            break
        open_ = (F.col("chance") > 0) & (F.col("chance") < 1)
        done.append(rows.where(~open_))
        rows = rows.where(open_)
        groups = F.ceil(groups / GROUP_ROWS)
        most = -(-most // GROUP_ROWS)
    mixed = done[0]
    for more in done[1:]:
        mixed = mixed.unionByName(more)
    copies = (F.col("whole") + F.col("chance")).cast("long")
    return mixed.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )
