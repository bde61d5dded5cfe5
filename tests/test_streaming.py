"""Streaming jobs: restarts, shared stores, and reads that arrive late or carry a wrong date."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from plowline.functions.reference_sql import render
from plowline.operators.rollups import TRIP_DAILY_SQL
from plowline.sources.rollup_store import RollupStore
from plowline.sources.schemas import SCHEMAS
from plowline.sources.tables import Tables
from plowline.streaming import continuous
from plowline.streaming.stores import merge_into
from support import assert_same

NOON = dt.datetime(2026, 1, 10, 12, tzinfo=dt.timezone.utc)


@pytest.fixture
def tables(spark):
    return Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


def _arrive(start, spark, table, folder, *slices):
    """Each slice arrives, the query catches up and stops."""
    for rows in slices:
        rows.write.mode("append").parquet(folder)
        start(spark.readStream.schema(SCHEMAS[table]).parquet(folder)).awaitTermination()


def _halves(df):
    odd = F.coalesce(F.col("id") % 2 == 1, F.lit(False))
    return df.where(odd), df.where(~odd)


def _read(number, detected, received):
    """A made-up plate read."""
    return (number, 1, "123ABC02", 0.9, detected, None, received)


def _reads(spark, *rows):
    return spark.createDataFrame(rows, SCHEMAS["lpr_events"])


def test_trip_stream_goes_on_after_a_stop(spark, tables, tmp_path):
    store = RollupStore(spark, str(tmp_path / "store"))
    _arrive(lambda rows: continuous.trip_daily_stream(rows, tables, store, str(tmp_path / "checkpoint")),
            spark, "trips", str(tmp_path / "source"), *_halves(tables["trips"]))
    assert_same(store.read("trip_daily"), tables.folder, render(TRIP_DAILY_SQL))


def test_two_streams_on_one_store_both_count_all_their_rows(spark, tables, tmp_path):
    store = RollupStore(spark, str(tmp_path / "store"))
    source = str(tmp_path / "source")
    _arrive(lambda rows: continuous.trip_daily_stream(rows, tables, store, str(tmp_path / "daily")),
            spark, "trips", source, tables["trips"])
    trips = spark.readStream.schema(SCHEMAS["trips"]).parquet(source)
    continuous.violation_hourly_stream(trips, store, str(tmp_path / "hourly")).awaitTermination()
    counted = store.read("violation_hourly", continuous.VIOLATION_HOURLY_SCHEMA).agg(F.sum("violations")).first()[0]
    assert counted == tables["trips"].where("status <> 'OK'").count() > 0
    assert_same(store.read("trip_daily"), tables.folder, render(TRIP_DAILY_SQL))


def test_a_batch_given_again_is_not_counted_twice(spark, tables, tmp_path):
    store = RollupStore(spark, str(tmp_path / "store"))
    rows = continuous.trip_daily(tables)
    for _ in range(2):
        merge_into(store, "trip_daily", rows.schema, rows, continuous.TRIP_DAILY_KEYS, "bucket", "a query", 7,
                   {"total_trips": "sum", "total_volume_m3": "volume", "violation_count": "sum"})
    assert_same(store.read("trip_daily"), tables.folder, render(TRIP_DAILY_SQL))


@pytest.fixture
def late_reads(spark):
    """Read 1 comes again a month later; read 2 is dated a year ahead; read 3 is older than both."""
    day, year = dt.timedelta(days=1), dt.timedelta(days=365)
    return (
        _reads(spark, _read(1, NOON, NOON), _read(1, NOON, NOON + day), _read(2, NOON + year, NOON)),
        _reads(spark, _read(1, NOON, NOON + 30 * day), _read(3, NOON - 20 * day, NOON + 30 * day)),
    )


def test_each_read_is_written_once_however_late_it_comes(spark, late_reads, tmp_path):
    output = str(tmp_path / "reads")
    _arrive(lambda rows: continuous.lpr_reads_dedup_stream(rows, output, str(tmp_path / "checkpoint")),
            spark, "lpr_events", str(tmp_path / "source"), *late_reads)
    written = continuous.read_deduplicated(spark, output)
    assert sorted(r["id"] for r in written.collect()) == [1, 2, 3]
    assert written.where((F.col("id") == 1) & (F.col("created_at") == F.lit(NOON))).count() == 1


def test_a_batch_looks_only_at_the_days_of_its_reads(spark, late_reads, tmp_path):
    """Also reads without a time are written once; a batch given again replaces its own rows."""
    output = str(tmp_path / "reads")
    untimed = _reads(spark, _read(9, None, NOON))
    for number, batch in enumerate([late_reads[0], untimed, untimed, *late_reads]):
        continuous._append_new_reads(batch, output, f"made-up-{number}")
    for _ in range(2):
        assert [r["id"] for r in continuous._append_new_reads(_reads(spark, _read(4, NOON, NOON)), output, "again").collect()] == [4]
    assert sorted(r["id"] for r in continuous.read_deduplicated(spark, output).collect()) == [1, 2, 3, 4, 9]
    files = continuous._written_reads(spark, output, [NOON.date()]).inputFiles()
    assert files and all("2026-01-10" in name or "HIVE_DEFAULT" in name for name in files)


def test_each_read_is_counted_once_however_late_it_comes(spark, late_reads, tmp_path):
    store = RollupStore(spark, str(tmp_path / "store"))
    _arrive(lambda rows: continuous.camera_hourly_reads_stream(rows, store, str(tmp_path / "checkpoint")),
            spark, "lpr_events", str(tmp_path / "source"), *late_reads)
    hours = store.read("camera_hourly_reads", continuous.CAMERA_HOURLY_SCHEMA)
    assert [r["reads"] for r in hours.collect()] == [1, 1, 1]


def _load(number, detected, received, volume=5.0, camera=1):
    """A made-up load measurement."""
    return (number, camera, volume, detected, None, received)


def _passes(spark, folder, *slices):
    """The gate passes after slices of reads and measurements have arrived, the query stopping after each."""
    for reads, loads in slices:
        _reads(spark, *reads).write.mode("append").parquet(f"{folder}/reads")
        spark.createDataFrame(loads, SCHEMAS["volume_events"]).write.mode("append").parquet(f"{folder}/loads")
        continuous.gate_passes_stream(
            spark.readStream.schema(SCHEMAS["lpr_events"]).parquet(f"{folder}/reads"),
            spark.readStream.schema(SCHEMAS["volume_events"]).parquet(f"{folder}/loads"),
            f"{folder}/passes", f"{folder}/checkpoint").awaitTermination()
    rows = continuous.read_gate_passes(spark, f"{folder}/passes").collect()
    return {r["event_id"]: (r["volume_event_id"], r["volume_m3"]) for r in rows}


def test_reads_and_measurements_pair_whichever_comes_first(spark, tmp_path):
    second, day = dt.timedelta(seconds=1), dt.timedelta(days=1)
    passes = _passes(
        spark, str(tmp_path),
        # Read 1 waits for its measurement, measurement 22 for its read; read 3 is dated a year ahead.
        ([_read(1, NOON, NOON), _read(3, NOON + 365 * day, NOON), _read(4, NOON, NOON)],
         [_load(22, NOON + 61 * second, NOON), _load(23, NOON, NOON, camera=2)]),
        ([_read(5, NOON + 3 * day, NOON + 3 * day)], [_load(24, NOON + 3 * day - second, NOON + 3 * day)]),
        ([_read(2, NOON + second, NOON + 3.9 * day), _read(1, NOON, NOON + 3.9 * day)],
         [_load(21, NOON + 60 * second, NOON + 3.9 * day, None), _load(20, NOON + 60 * second, NOON + 3.9 * day, 7.0),
          _load(20, NOON + 60 * second, NOON + 3.95 * day, 8.0)]),
    )
    # Read 2 is within a minute of measurements 20, 21 and 22; read 5 has one only before it.
    assert passes == {1: (20, 7.0), 2: (20, 7.0), 4: (20, 7.0)}


def test_a_read_at_a_busy_gate_is_stored_with_its_earliest_measurement_only(spark, tmp_path):
    loads = [_load(number, NOON + dt.timedelta(seconds=number), NOON) for number in range(10, 50)]
    assert _passes(spark, str(tmp_path), ([_read(1, NOON, NOON)], loads)) == {1: (10, 5.0)}
    assert spark.read.parquet(str(tmp_path / "passes")).count() == 1


def test_passes_of_nothing_are_none(spark, tmp_path):
    assert _passes(spark, str(tmp_path), ([], [])) == {}


def test_passes_equal_a_join_of_the_whole_tables(spark, tables, tmp_path):
    for received in ("created_at < '2026-01-15'", "created_at >= '2026-01-15'"):
        tables["lpr_events"].where(received).write.mode("append").parquet(str(tmp_path / "reads"))
        tables["volume_events"].where(received).write.mode("append").parquet(str(tmp_path / "loads"))
        continuous.gate_passes_stream(
            spark.readStream.schema(SCHEMAS["lpr_events"]).parquet(str(tmp_path / "reads")),
            spark.readStream.schema(SCHEMAS["volume_events"]).parquet(str(tmp_path / "loads")),
            str(tmp_path / "passes"), str(tmp_path / "checkpoint")).awaitTermination()
    assert assert_same(continuous.read_gate_passes(spark, str(tmp_path / "passes")), tables.folder,
                       continuous.GATE_PASSES_SQL) > 0
