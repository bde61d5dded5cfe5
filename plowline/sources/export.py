"""JSON export of report sections.

A report is a set of sections, each the rows of one report operator.  A
section is serialized the way the reports are delivered to clients: one JSON
object per row with snake_case fields, NULL fields omitted (but for
``WRITTEN_NULLS``), nested records as objects and timestamps in ISO-8601 UTC.  ``section_payload`` turns a section's
rows into one JSON array string, keeping the section's row order; it is one
small aggregation over rows that are already a bounded report (a top-k, one row
per dimension member or per day).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "true"}

# Fields that clients expect in every object: a trip without them is open or unmeasured.
WRITTEN_NULLS = ("exit_at", "detected_volume_entry", "detected_volume_exit")

REPORT_SCHEMA = "section string, payload string"


def row_json(df: DataFrame, leave_out: tuple[str, ...] = ()) -> Column:
    """Each row as one JSON object; parsing it with the columns' types gives the row again."""
    names = [c for c in df.columns if c not in leave_out]
    filled = F.to_json(F.struct(*names), JSON_OPTIONS)
    nulls = [F.when(F.col(c).isNull(), F.lit(f'"{c}":null')) for c in names if c in WRITTEN_NULLS]
    if not nulls:
        return filled
    inner = F.substring(filled, F.lit(2), F.length(filled) - 2)
    return F.concat(F.lit("{"), F.concat_ws(",", F.when(inner != "", inner), *nulls), F.lit("}"))


def section_payload(name: str, df: DataFrame, order: list[Column] | None = None,
                    leave_out: tuple[str, ...] = ()) -> DataFrame:
    """One row ``(section, payload)`` where payload is the JSON array of ``df``'s rows.

    ``order`` lists sort columns of ``df`` that fix the array order; rows are
    sorted inside the single aggregated array, so no global sort of the input
    is needed.
    """
    keys = order or []
    keyed = df.select(*[k.alias(f"_k{i}") for i, k in enumerate(keys)], row_json(df, leave_out).alias("_json"))
    entry = F.struct(*[F.col(f"_k{i}") for i in range(len(keys))], F.col("_json"))
    collected = keyed.agg(F.array_sort(F.collect_list(entry)).alias("_rows"))
    payload = F.concat(F.lit("["), F.array_join(F.transform("_rows", lambda r: r["_json"]), ","), F.lit("]"))
    return collected.select(F.lit(name).alias("section"), payload.alias("payload"))


def assemble(spark: SparkSession, sections: list[DataFrame]) -> DataFrame:
    """Union section rows into one report frame (section, payload)."""
    out = spark.createDataFrame([], REPORT_SCHEMA)
    for part in sections:
        out = out.unionByName(part)
    return out


def write_report(report: DataFrame, path: str) -> DataFrame:
    """Write a report as one JSON document and return its (section, payload) rows.

    ``<path>/document`` holds a single JSON object mapping each section name to
    its array of rows; ``<path>/sections`` holds the same rows as a table, which
    is what is returned.  The report is computed once (persisted while both are
    written) and is assembled by Spark, never collected to the driver.
    """
    rows = report.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Section names are fixed identifiers, so they need no escaping as JSON keys.
        entry = F.concat(F.lit('"'), F.col("section"), F.lit('":'), F.col("payload"))
        document = rows.agg(F.concat(F.lit("{"), F.array_join(F.array_sort(F.collect_list(entry)), ","),
                                     F.lit("}")).alias("value"))
        document.coalesce(1).write.text(f"{path}/document")
        rows.write.parquet(f"{path}/sections")
    finally:
        rows.unpersist()
    return report.sparkSession.read.schema(REPORT_SCHEMA).parquet(f"{path}/sections")


def write_rows_json(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write any report's rows as JSON lines to a new folder, one file per partition."""
    df.select(row_json(df).alias("value")).write.option("compression", compression).text(path, lineSep="\n")


def read_rows_json(spark: SparkSession, path: str, key: str, key_type: str = "bigint") -> DataFrame:
    """The objects under ``path`` as text in ``json``, with their field ``key`` beside them."""
    lines = spark.read.text(path, lineSep="\n")
    return lines.select(F.from_json("value", f"{key} {key_type}")[key].alias(key), F.col("value").alias("json"))
