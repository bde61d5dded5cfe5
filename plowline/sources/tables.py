"""Reading the domain tables.

``load_tables`` reads one Parquet table per domain table from a folder and
returns a :class:`Tables` mapping of typed DataFrames.  Each table is checked
against its declared schema: a missing or unreadable declared column stops the
job with an error naming table and column, extra columns are dropped, and a
table whose file is absent becomes a typed empty DataFrame, so reports over a
partial deployment still run and simply see no rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plowline.sources.schemas import SCHEMAS, TABLE_NAMES, readable_as


class SchemaMismatchError(ValueError):
    """A stored table lacks a declared column or holds it with an unreadable type."""


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` onto the declared schema of table ``name``.

    Raises :class:`SchemaMismatchError` naming table and column when a declared
    column is absent or stored with a type that cannot be read as declared.
    """
    declared = SCHEMAS[name]
    stored = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in declared.fields:
        if field.name not in stored:
            raise SchemaMismatchError(f"table {name}: declared column {field.name} is missing")
        if not readable_as(stored[field.name], field.dataType):
            raise SchemaMismatchError(
                f"table {name}: column {field.name} is stored as "
                f"{stored[field.name].simpleString()}, declared {field.dataType.simpleString()}"
            )
        col = F.col(field.name)
        if stored[field.name] != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """A typed empty DataFrame standing in for an absent table."""
    return spark.createDataFrame([], SCHEMAS[name])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Read ``<folder>/<name>.parquet`` (or a ``<name>`` directory); None when absent."""
    for candidate in (f"{folder.rstrip('/')}/{name}.parquet", f"{folder.rstrip('/')}/{name}"):
        try:
            return spark.read.parquet(candidate)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                continue
            raise
    return None


class Tables(Mapping[str, DataFrame]):
    """Read-only mapping from domain table name to a DataFrame of its declared schema.

    Tables are resolved lazily on first access.  Frames supplied by the caller
    (for example from ``spark.read.jdbc`` or a test) are conformed to the
    declared schema; names that were neither supplied nor found are typed
    empty tables.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = {}
        self._raw: dict[str, DataFrame] = {}
        # When set (by a report that reads one fact in many sections), scoped trip
        # facts are built once, persisted and reused; see plowline.plans.facts.
        self.fact_memo: dict | None = None
        self._present: dict[str, bool] = {}
        for name, df in (frames or {}).items():
            if name not in SCHEMAS:
                raise KeyError(f"unknown domain table {name}")
            self._frames[name] = conform(df, name)
            self._present[name] = True

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> Tables:
        return cls(spark, None, frames)

    def reopened(self) -> Tables:
        """The same tables with their files listed anew, so that rows added since are read too."""
        given = {name: df for name, df in self._frames.items() if self._present[name] and name not in self._raw}
        return Tables(self.spark, self.folder, given)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(name)
        if name not in self._frames:
            raw = read_table(self.spark, self.folder, name) if self.folder else None
            self._present[name] = raw is not None
            if raw is not None:
                self._raw[name] = raw
            self._frames[name] = conform(raw, name) if raw is not None else empty_table(self.spark, name)
        return self._frames[name]

    def in_range(self, name: str, time_col: str, rng) -> DataFrame:
        """Rows of ``name`` with ``time_col`` inside ``rng``, pruning day partitions when stored so.

        A table stored partitioned by the UTC day of its time column (a
        ``<time>_date`` directory column such as ``entry_date`` for trips or
        ``detected_date`` for events) gets a predicate on that column too, so
        only the range's day folders are listed and read.
        """
        self[name]
        raw = self._raw.get(name)
        day_col = time_col.removesuffix("_at") + "_date"
        if raw is not None and day_col in raw.columns:
            days = F.col(day_col).between(F.lit(rng.start.date()), F.lit(rng.end.date()))
            return conform(raw.where(days), name).where(rng.contains(time_col))
        return self[name].where(rng.contains(time_col))

    def present(self, name: str) -> bool:
        self[name]
        return self._present[name]

    def __iter__(self) -> Iterator[str]:
        return iter(TABLE_NAMES)

    def __len__(self) -> int:
        return len(TABLE_NAMES)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self[name]
        raise AttributeError(name)


def load_tables(spark: SparkSession, folder: str) -> Tables:
    """Open the domain tables stored under ``folder``; every declared table is validated."""
    tables = Tables(spark, folder)
    for name in TABLE_NAMES:
        tables[name]
    return tables


def tables_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all twelve tables and report ``table_name, rows, distinct_ids`` per table.

    ``rows`` counts rows, repeated rows included; ``distinct_ids`` counts the
    distinct non-NULL values of the table's first column.  Absent tables report
    zeros.  The twelve counts run as one job: each table contributes a partial
    aggregate and the results are unioned.
    """
    tables = load_tables(spark, folder)
    parts = []
    for name in TABLE_NAMES:
        key = SCHEMAS[name].fields[0].name
        parts.append(
            tables[name].agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct(F.col(key)).alias("distinct_ids"),
            ).select(F.lit(name).alias("table_name"), "rows", "distinct_ids")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


__all__ = [
    "SchemaMismatchError", "Tables", "conform", "empty_table", "load_tables", "read_table",
    "tables_load",
]


# Reference SQL (DuckDB) stating what the load report returns; tests compare with it.

TABLES_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows, count(DISTINCT {SCHEMAS[name].fields[0].name}) "
    f"AS distinct_ids FROM {name}"
    for name in TABLE_NAMES)
