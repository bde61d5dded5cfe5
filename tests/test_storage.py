"""Loading tables, stored rollups (build, refresh, incremental, restart) and report documents."""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pytest
from pyspark.sql import functions as F

from plowline.operators import rollups
from plowline.operators.rollups import ROLLUP_NAMES, ROLLUPS
from plowline.plans.params import JobParams
from plowline.plans.reports import build_report
from plowline.sources.rollup_store import RollupStore
from plowline.sources.schemas import SCHEMAS
from plowline.sources.tables import SchemaMismatchError, Tables, tables_load
from support import spark_rows


def fresh(scratch_dir, name):
    return f"{scratch_dir}/{name}-{uuid.uuid4().hex[:8]}"


def test_tables_load_reports_absent_tables_as_empty(spark, sf001, scratch_dir):
    folder = fresh(scratch_dir, "partial")
    spark.read.parquet(f"{sf001}/trips.parquet").write.parquet(f"{folder}/trips.parquet")
    got = {r["table_name"]: (r["rows"], r["distinct_ids"]) for r in tables_load(spark, folder).collect()}
    assert len(got) == 12
    assert got["trips"][0] == got["trips"][1] > 0
    assert got["tickets"] == (0, 0)


def test_missing_or_mistyped_declared_column_names_table_and_column(spark, sf001, scratch_dir):
    folder = fresh(scratch_dir, "broken")
    spark.read.parquet(f"{sf001}/trips.parquet").drop("status").write.parquet(f"{folder}/trips.parquet")
    (spark.read.parquet(f"{sf001}/tickets.parquet").withColumn("created_at", F.lit("yesterday"))
     .write.parquet(f"{folder}/tickets.parquet"))
    with pytest.raises(SchemaMismatchError, match="trips.*status"):
        Tables(spark, folder)["trips"]
    with pytest.raises(SchemaMismatchError, match="tickets.*created_at"):
        Tables(spark, folder)["tickets"]


def test_extra_columns_are_dropped_and_narrow_types_widened(spark, sf001, scratch_dir):
    folder = fresh(scratch_dir, "wide")
    (spark.read.parquet(f"{sf001}/polygons.parquet")
     .withColumn("daily_capacity_m3", F.col("daily_capacity_m3").cast("float"))
     .withColumn("extra", F.lit(1)).write.parquet(f"{folder}/polygons.parquet"))
    polygons = Tables(spark, folder)["polygons"]
    assert polygons.schema == SCHEMAS["polygons"]


def _summary(store):
    return spark_rows(store.summary())[1]


def test_materialize_keeps_existing_unless_rebuilt(spark, sf001, scratch_dir):
    tables = Tables(spark, sf001)
    store = RollupStore(spark, fresh(scratch_dir, "store"))
    first = _summary_of(store.materialize(tables))
    commits = store.manifest().select("commit_id").distinct().count()
    store.materialize(tables)
    assert store.manifest().select("commit_id").distinct().count() == commits
    rebuilt = _summary_of(store.materialize(tables, rebuild=True))
    assert rebuilt == first
    for name in ROLLUP_NAMES:
        assert spark_rows(store.read(name))[1] == spark_rows(ROLLUPS[name](tables))[1]


def _summary_of(df):
    return spark_rows(df)[1]


def test_refresh_touches_only_given_days_and_drops_emptied_days(spark, sf001, scratch_dir):
    full = Tables(spark, sf001)
    day = dt.date(2026, 1, 20)
    other = dt.date(2026, 1, 21)
    # Trips of one day vanish upstream: refreshing that day must empty it, other days keep rows.
    thinned = Tables.from_frames(
        spark, **{name: full[name] for name in SCHEMAS if name != "trips"},
        trips=full["trips"].where(F.to_date("entry_at") != F.lit(day)))
    store = RollupStore(spark, fresh(scratch_dir, "refresh"))
    store.materialize(full)
    out = store.refresh_days(thinned, [day, other])
    assert {r["bucket"].date() for r in out.collect()} == {other}
    stored = store.read("trip_daily")
    assert stored.where(F.to_date("bucket") == F.lit(day)).count() == 0
    expected = rollups.trip_daily(thinned)
    assert spark_rows(stored)[1] == spark_rows(expected)[1]


def test_incremental_runs_converge_to_a_full_rebuild(spark, sf001, scratch_dir):
    full = Tables(spark, sf001)
    cut = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)

    def snapshot(until):
        frames = {name: full[name] for name in SCHEMAS if name != "trips"}
        trips = full["trips"] if until is None else full["trips"].where(F.col("updated_at") <= F.lit(until))
        return Tables.from_frames(spark, trips=trips, **frames)

    store = RollupStore(spark, fresh(scratch_dir, "incremental"))
    store.incremental_update(snapshot(cut))
    assert store.watermark() <= cut
    # A run that stops after writing data but before committing leaves no trace in the results.
    changed = full["trips"].where(F.col("updated_at") > F.lit(store.watermark()))
    store._write_days("trip_daily", rollups.trip_daily(full, changed))
    store.incremental_update(full)
    assert store.incremental_update(full).count() == 0
    for name in ROLLUP_NAMES:
        assert spark_rows(store.read(name))[1] == spark_rows(ROLLUPS[name](full))[1]


@pytest.mark.parametrize("report", ["dashboard_report", "trips_report", "violations_report",
                                    "performance_report", "contracts_report", "technical_report",
                                    "trip_card_report", "areas_report", "drivers_report",
                                    "vehicles_report"])
def test_report_sections_parse_back_to_their_rows(spark, sf001, report):
    params = JobParams(role="KGU_ZKH_USER", org_id=11000001007,
                       end=dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc),
                       as_of=dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc))
    tables = Tables(spark, sf001)
    tables.fact_memo = {}
    doc = {r["section"]: json.loads(r["payload"]) for r in build_report(report, tables, params).collect()}
    assert doc
    for rows in doc.values():
        assert isinstance(rows, list)
    if report == "performance_report":
        counts = [r["trip_count"] for r in doc["contractors"]]
        assert counts == sorted(counts, reverse=True) and len(counts) <= 10
    if report == "trips_report":
        buckets = [r["bucket"] for r in doc["series"]]
        assert buckets == sorted(buckets)
        assert sum(r["share"] for r in doc["top_drivers"]) == pytest.approx(1.0)
    if report == "dashboard_report":
        assert len(doc["stats"]) == 1 and set(doc["range"][0]) == {"from_ts", "to_ts"}


def test_report_job_writes_one_json_document(spark, sf001):
    import glob
    from plowline import jobs
    from plowline.sources.rollup_store import store_root
    files = (store_root(spark, sf001, "reports") + "/performance_report/*/document/part-*").replace("file:", "")
    earlier = set(glob.glob(files))
    rows = {r["section"]: r["payload"] for r in jobs.performance_report(spark, sf001).collect()}
    texts = [open(f, encoding="utf-8").read() for f in glob.glob(files) if f not in earlier]
    texts = [t for t in texts if t.strip()]
    assert len(texts) == 1
    document = json.loads(texts[0])
    assert set(document) == {"contractors", "drivers", "vehicles"}
    assert all(document[k] == json.loads(v) for k, v in rows.items())


def test_trip_cards_are_exported_as_compressed_lines(spark, sf001):
    import glob
    import gzip
    from plowline import jobs
    from plowline.sources.rollup_store import store_root
    files = (store_root(spark, sf001, "reports") + "/trip_cards/*/part-*").replace("file:", "")
    earlier = set(glob.glob(files))
    cards = [r["json"] for r in jobs.report_export_json(spark, sf001).collect()]
    written = [name for name in glob.glob(files) if name not in earlier]
    assert written and all(name.endswith(".gz") for name in written)
    lines = [line for name in written for line in gzip.open(name, "rt", encoding="utf-8").read().split("\n") if line]
    assert sorted(lines) == sorted(cards) and len(cards) == Tables(spark, sf001)["trips"].count()


def test_cards_for_chosen_trips_equal_the_full_card_rows(spark, sf001):
    from plowline.operators import trips
    from plowline.plans.scope import Scope
    tables = Tables(spark, sf001)
    chosen = tables["trips"].orderBy("id").limit(7).select("id")
    ids = [r["id"] for r in chosen.collect()] + [-1]
    wanted = spark.createDataFrame([(i,) for i in ids], "id bigint")
    few = trips.trip_card(tables, Scope.city(), wanted)
    full = trips.trip_card(tables, Scope.city()).where(F.col("trip_id").isin(ids))
    assert spark_rows(few)[1] == spark_rows(full)[1]
    assert few.count() == 7


def test_command_line_writes_report_rows_as_json_lines(spark, sf001, scratch_dir):
    import glob
    from plowline.__main__ import main
    out = fresh(scratch_dir, "cli")
    main(["contractor_performance", "--tables", sf001, "--out", out, "--role", "KGU_ZKH_ADMIN",
          "--org", "11000001007", "--from", "2026-01-05T12:00:00Z", "--to", "2026-02-28T00:00:00Z"])
    lines = [json.loads(line) for f in glob.glob(f"{out}/part-*") for line in open(f, encoding="utf-8")]
    assert 0 < len(lines) <= 10
    assert {"contractor_id", "trip_count", "utilization"} <= set(lines[0])
