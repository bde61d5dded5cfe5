"""Stored daily rollups: build, refresh given days, and keep current incrementally.

Layout under a store root (a shared folder, never a machine-local one)::

    <root>/<rollup>/v=<version>/bucket_date=<day>/part-*.parquet   immutable data
    <root>/_manifest/part-*.parquet                                commit log

Data files are never modified.  A commit appends one small manifest file whose
rows name, for each rollup and day it touches, the version folder now holding
that day (or a tombstone when the day became empty), together with the
incremental watermark.  A manifest file appears atomically when its write job
commits, so:

* a rebuild or refresh becomes visible all at once, and a run that stops
  before its commit leaves the previous state untouched;
* the watermark is committed in the same file as the rollup days it covers, so
  a restarted incremental run resumes exactly where the last committed run
  ended - nothing is lost or counted twice.

Readers take, per rollup and day, the latest manifest entry and read just those
day folders.  The manifest holds one row per rollup and day and commit, so it
stays small (a few thousand rows per year of history).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plowline.operators.rollups import (
    AREA_DAILY_SQL, CONTRACT_DAILY_SQL, ROLLUP_NAMES, ROLLUPS, TRIP_DAILY_SQL, VIOLATION_DAILY_SQL,
)
from plowline.sources.shared_folder import shared_folder
from plowline.sources.tables import Tables

MANIFEST_SCHEMA = T.StructType([
    T.StructField("rollup", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("version", T.StringType()),
    T.StructField("commit_id", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("watermark", T.TimestampType()),
    T.StructField("query_id", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])

# The measure summed per day in the returned summaries.
SUMMARY_MEASURE = {
    "trip_daily": "total_trips",
    "violation_daily": "violation_count",
    "contract_daily": "total_trips",
    "area_daily": "total_trips",
}

# What the store keeps current: the rollups that reports list, and the crews behind distinct counts of any period.
STORED = (*ROLLUP_NAMES, "area_crews")

# Days of a history whose length is not known yet.
DAYS = 200

SUMMARY_SCHEMA = "rollup_name string, bucket timestamp, stored_rows bigint, total_trips bigint"


def store_root(spark: SparkSession, tables_dir: str, kind: str = "rollups") -> str:
    """Where a job keeps its stored tables for the source folder ``tables_dir``.

    ``plowline.output_dir`` when set; otherwise a folder under the cluster's
    shared ``spark.checkpoint.dir``.  Each source folder gets its own sub-folder,
    so stores built from different data never mix.
    """
    base = spark.conf.get("plowline.output_dir", None)
    if not base:
        base = f"{shared_folder(spark).rstrip('/')}/plowline"
    source = "".join(ch if ch.isalnum() else "_" for ch in tables_dir.strip("/"))
    return f"{base.rstrip('/')}/{source}/{kind}"


def dealt_by_day(rows: DataFrame, day: str, n_days: int | None = None) -> DataFrame:
    """Rows dealt out for writing them by day: with more shuffle partitions than days, each day over several tasks."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slices = max(1, partitions // (n_days or DAYS))
    if slices == 1:
        return rows.repartition(partitions, day)
    plain = [F.col(f.name) for f in rows.schema.fields if not isinstance(f.dataType, (T.BinaryType, T.ArrayType))]
    return rows.repartition(partitions, F.col(day), F.pmod(F.xxhash64(*plain), F.lit(slices)))


class RollupStore:
    """The stored rollups under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # --- manifest ------------------------------------------------------------------------------

    def manifest(self) -> DataFrame:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.root}/_manifest")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return self.spark.createDataFrame([], MANIFEST_SCHEMA)
            raise

    def current(self) -> DataFrame:
        """Latest manifest entry per rollup and day (tombstones included)."""
        latest = Window.partitionBy("rollup", "day").orderBy(F.desc("committed_at"), F.desc("commit_id"))
        return (self.manifest().withColumn("_r", F.row_number().over(latest))
                .where(F.col("_r") == 1).drop("_r"))

    def has(self, rollup: str, live: dict | None = None) -> bool:
        return bool((live if live is not None else self.live_days()).get(rollup))

    def watermark(self) -> dt.datetime | None:
        """Up to which change all rollups are current; None if one has never been built.

        Each rollup has its own, since a run may build only those that are missing.
        """
        marks = (self.manifest().where(F.col("rollup").isin(list(STORED)) & F.col("watermark").isNotNull())
                 .groupBy("rollup").agg(F.unix_micros(F.max("watermark")).alias("w")).collect())
        if len(marks) < len(STORED):
            return None
        return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=min(r["w"] for r in marks))

    def last_batch(self, table: str, query_id: str) -> int | None:
        """The latest micro-batch of a streaming query that ``table`` holds; None before its first.

        Every query numbers its batches from 0, so the number alone says nothing.
        """
        return (self.manifest().where((F.col("rollup") == table) & (F.col("query_id") == query_id))
                .agg(F.max("batch_id")).first()[0])

    def commit(self, entries: list[tuple], watermark: dt.datetime | None = None,
               query_id: str | None = None, batch_id: int | None = None) -> None:
        """Append one manifest file: the atomic commit point of a run."""
        commit_id = uuid.uuid4().hex
        now = dt.datetime.now(dt.timezone.utc)
        rows = [(rollup, day, version, commit_id, now, watermark, query_id, batch_id)
                for rollup, day, version in entries or [("", None, None)]]
        (self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{self.root}/_manifest"))

    # --- data ----------------------------------------------------------------------------------

    def live_days(self) -> dict[str, list[tuple[dt.date, str]]]:
        """Per table, the stored (day, version) pairs, from one read of the manifest."""
        live: dict[str, list[tuple[dt.date, str]]] = {}
        for r in self.current().where(F.col("version").isNotNull()).select("rollup", "day", "version").collect():
            live.setdefault(r["rollup"], []).append((r["day"], r["version"]))
        return live

    def read(self, rollup: str, schema: T.StructType | None = None,
             days: list[dt.date] | None = None,
             live: dict[str, list[tuple[dt.date, str]]] | None = None) -> DataFrame:
        """The stored rows of one table (typed empty when nothing is stored).

        ``days`` limits the read to those day folders; ``live`` reuses a
        manifest snapshot from :meth:`live_days`.
        """
        schema = schema or self._schema(rollup)
        entries = (live if live is not None else self.live_days()).get(rollup, [])
        if days is not None:
            wanted = set(days)
            entries = [(day, version) for day, version in entries if day in wanted]
        if not entries:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.root}/{rollup}/v={version}/bucket_date={day.isoformat()}" for day, version in entries]
        return self.spark.read.schema(schema).parquet(*paths)

    def _schema(self, rollup: str) -> T.StructType:
        return ROLLUPS[rollup](_EmptyTables(self.spark)).schema

    def _write_days(self, rollup: str, rows: DataFrame, time_col: str = "bucket",
                    days: list[dt.date] | None = None) -> tuple[str, list[dt.date]]:
        """Write rows partitioned by day into a fresh version folder; return it and its days.


        ``days`` names the days the rows cover when the caller knows them;
        otherwise they are read back from the written folder.
        """
        version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{rollup}/v={version}"
        (dealt_by_day(rows.withColumn("bucket_date", F.to_date(time_col)), "bucket_date", days and len(days))
         .write.partitionBy("bucket_date").parquet(path))
        if days is not None:
            return version, list(days)
        try:
            days = [r["bucket_date"] for r in
                    self.spark.read.parquet(path).select("bucket_date").distinct().collect()]
        except Exception as exc:
            if "UNABLE_TO_INFER_SCHEMA" in str(exc) or "PATH_NOT_FOUND" in str(exc):
                days = []
            else:
                raise
        return version, days

    def summary(self, rollups=ROLLUP_NAMES, days: list[dt.date] | None = None) -> DataFrame:
        """Per rollup and stored day: row count and summed trips (violations for violation_daily)."""
        out = self.spark.createDataFrame([], SUMMARY_SCHEMA)
        live = self.live_days()
        for rollup in rollups:
            rows = self.read(rollup, live=live, days=days)
            out = out.unionByName(rows.groupBy("bucket").agg(
                F.count(F.lit(1)).alias("stored_rows"),
                F.sum(SUMMARY_MEASURE[rollup]).cast("long").alias("total_trips"),
            ).select(F.lit(rollup).alias("rollup_name"), "bucket", "stored_rows", "total_trips"))
        return out

    # --- maintenance ---------------------------------------------------------------------------

    def materialize(self, tables: Tables, rebuild: bool = False) -> DataFrame:
        """Build each rollup over all trip history unless already stored (or ``rebuild``).

        A rebuild writes a new version of every day and tombstones stored days
        that no longer have rows, all in one commit.
        """
        self._build(tables, rebuild)
        return self.summary()

    def _build(self, tables: Tables, rebuild: bool = False) -> None:
        entries: list[tuple] = []
        live = self.live_days()
        for rollup in STORED:
            if not rebuild and self.has(rollup, live):
                continue
            version, days = self._write_days(rollup, ROLLUPS[rollup](tables))
            stale = {day for day, _ in live.get(rollup, [])}
            entries += [(rollup, day, version) for day in days]
            entries += [(rollup, day, None) for day in stale - set(days)]
        if entries:
            self.commit(entries, watermark=self._max_updated(tables["trips"]))

    def refresh_days(self, tables: Tables, days: list[dt.date], watermark: dt.datetime | None = None,
                     ) -> DataFrame:
        """Recompute the given days of every rollup from current trips and tickets.

        Other days are untouched; a day whose recomputation is empty is
        tombstoned.  ``watermark`` is committed together with the days.
        """
        self._recompute(tables, days, watermark)
        return self.summary(days=days)

    def _recompute(self, tables: Tables, days: list[dt.date], watermark: dt.datetime | None) -> None:
        days = sorted(set(days))
        entries: list[tuple] = []
        if days:
            first = dt.datetime.combine(days[0], dt.time(), dt.timezone.utc)
            last = dt.datetime.combine(days[-1], dt.time(), dt.timezone.utc) + dt.timedelta(days=1)
            trips = (tables["trips"]
                     .where((F.col("entry_at") >= F.lit(first)) & (F.col("entry_at") < F.lit(last)))
                     .where(F.to_date("entry_at").isin(days)))
            for rollup in STORED:
                version, written = self._write_days(rollup, ROLLUPS[rollup](tables, trips))
                entries += [(rollup, day, version) for day in written]
                entries += [(rollup, day, None) for day in set(days) - set(written)]
        self.commit(entries, watermark=watermark)

    def incremental_update(self, tables: Tables) -> DataFrame:
        """Bring the rollups up to date with trips changed since the committed watermark.

        Reads trips with ``updated_at`` after the watermark, recomputes every
        day holding the entry day of such a trip, then commits those days with
        the new watermark (the largest ``updated_at`` read).  If trips written
        before the watermark have changed, their entry may have moved from
        another day, which is found by its number of trips.  Without any
        committed watermark the whole history is built.  Returns the summary of
        the recomputed days.
        """
        days = self._apply_changes(tables)
        return self.summary(days=days) if days else self.spark.createDataFrame([], SUMMARY_SCHEMA)

    def _apply_changes(self, tables: Tables) -> list[dt.date]:
        mark = self.watermark()
        trips = tables["trips"]
        changed = trips if mark is None else trips.where(F.col("updated_at") > F.lit(mark))
        older = F.lit(False) if mark is None else F.col("created_at") <= F.lit(mark)
        found = changed.agg(F.unix_micros(F.max("updated_at")).alias("w"), F.bool_or(older).alias("corrected"),
                            F.collect_set(F.to_date("entry_at")).alias("days")).first()
        if found["w"] is None:
            return []
        new_mark = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=found["w"])
        days = set(found["days"]) | (self._days_with_other_counts(trips) if found["corrected"] else set())
        self._recompute(tables, list(days), new_mark)
        return list(days)

    def _days_with_other_counts(self, trips: DataFrame) -> set[dt.date]:
        """Days on which the store counts more or fewer trips than there are."""
        stored = self.read("trip_daily").select(F.to_date("bucket").alias("day"), F.col("total_trips").alias("n"))
        present = trips.select(F.to_date("entry_at").alias("day"), F.lit(-1).cast("long").alias("n"))
        differ = stored.unionByName(present).groupBy("day").agg(F.sum("n").alias("n")).where("n <> 0")
        return {row["day"] for row in differ.collect()}

    def bring_up_to_date(self, tables: Tables) -> None:
        """Build what is missing and apply the trips changed since."""
        self._build(tables)
        self._apply_changes(tables)

    @staticmethod
    def _max_updated(trips: DataFrame) -> dt.datetime | None:
        w = trips.agg(F.unix_micros(F.max("updated_at")).alias("w")).first()["w"]
        return None if w is None else dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=w)


class _EmptyTables(Tables):
    """Typed empty domain tables, used to derive rollup schemas."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, None)


# Reference SQL (DuckDB): the per-day summary of the four rollups as a full rebuild stores them.

_ROLLUP_SQL = {
    "trip_daily": TRIP_DAILY_SQL,
    "violation_daily": VIOLATION_DAILY_SQL,
    "contract_daily": CONTRACT_DAILY_SQL,
    "area_daily": AREA_DAILY_SQL,
}


def _summary_sql(name: str, measure: str) -> str:
    return (f"SELECT '{name}' AS rollup_name, bucket, count(*) AS stored_rows, "
            f"CAST(sum({measure}) AS BIGINT) AS total_trips FROM ({_ROLLUP_SQL[name]}) GROUP BY bucket")


ROLLUP_MATERIALIZE_SQL = "\nUNION ALL\n".join(
    _summary_sql(name, SUMMARY_MEASURE[name]) for name in ROLLUP_NAMES)

ROLLUP_REFRESH_DAYS_SQL = (
    "SELECT * FROM (" + ROLLUP_MATERIALIZE_SQL + ") WHERE CAST(bucket AS DATE) "
    "BETWEEN CAST({AS_OF} AS DATE) - 6 AND CAST({AS_OF} AS DATE)")
