"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plowline.sources.shared_folder import kept


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that ``links`` (``a``, ``b``) reach from it.

    In each round every node joins the neighbour with the smallest hash, if
    that is smaller than its own, and links between joined nodes vanish.  Since
    hashes are random, a constant share of the nodes goes each round, also on
    long chains.
    """
    links = kept(links.where("a <> b").distinct())
    labels = kept(links.selectExpr("a AS node").union(links.selectExpr("b")).distinct().withColumn("label", F.col("node")))
    while links.limit(1).count():
        both = links.union(links.select("b", "a"))
        nearest = F.min(F.struct(F.xxhash64("b").alias("hash"), "b"))
        own = F.struct(F.xxhash64("a").alias("hash"), F.col("a").alias("b"))
        joined = kept(both.groupBy("a").agg(nearest.alias("near")).select("a", F.least("near", own)["b"].alias("into")))
        links = kept(
            links.join(joined, "a").select(F.col("into").alias("first"), F.col("b").alias("a"))
            .join(joined, "a").select(F.col("first").alias("a"), F.col("into").alias("b"))
            .where("a <> b").distinct()
        )
        labels = kept(
            labels.join(joined.withColumnRenamed("a", "label"), "label", "left")
            .select("node", F.coalesce("into", "label").alias("label"))
        )
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")
