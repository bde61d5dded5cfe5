"""Trips checked before billing, stored as a clean and a quarantined table that appear together.

One write job splits the trips by their faults into ``part=clean`` and
``part=quarantined``, each by day.  Readers follow the store's commit log, which
names the folder only after both halves are complete, so a run that stops
leaves neither half.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plowline.sources.rollup_store import RollupStore, dealt_by_day
from plowline.sources.schemas import SCHEMAS

TABLE = "checked_trips"


def store_checked_trips(store: RollupStore, trips: DataFrame) -> None:
    """Store ``trips``, all trips with their ``reasons``; those without any are clean."""
    version = uuid.uuid4().hex
    split = trips.select(
        *SCHEMAS["trips"].fieldNames(), F.when(F.size("reasons") > 0, F.col("reasons")).alias("reasons"),
        F.when(F.size("reasons") > 0, "quarantined").otherwise("clean").alias("part"), F.to_date("entry_at").alias("entry_date"))
    dealt_by_day(split, "entry_date").write.partitionBy("part", "entry_date").parquet(_folder(store, version))
    store.commit([(TABLE, None, version)])


def _folder(store: RollupStore, version: str) -> str:
    return f"{store.root}/{TABLE}/v={version}"


def _read(store: RollupStore, part: str) -> DataFrame:
    latest = store.current().where(F.col("rollup") == TABLE).first()
    if latest is None:
        raise LookupError("no checked trips are stored yet")
    schema = T.StructType([*SCHEMAS["trips"].fields, T.StructField("reasons", T.ArrayType(T.StringType())),
                           T.StructField("part", T.StringType()), T.StructField("entry_date", T.DateType())])
    rows = store.spark.read.schema(schema).parquet(_folder(store, latest["version"]))
    return rows.where(F.col("part") == part).drop("part", "entry_date")


def clean_trips(store: RollupStore) -> DataFrame:
    """The stored trips without a fault, with all columns of ``trips``."""
    return _read(store, "clean").drop("reasons")


def quarantined_trips(store: RollupStore) -> DataFrame:
    """The stored trips with a fault, with all columns of ``trips`` and their ``reasons``."""
    return _read(store, "quarantined")
