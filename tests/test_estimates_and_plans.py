"""Approximate reports against exact answers, and physical-plan checks."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math

import pytest
from pyspark.sql import functions as F

from plowline.functions.measures import duration_micros
from plowline.functions.plates import normalize_plate
from plowline.functions.ranking import percentile_disc
from plowline.functions.time import TimeRange
from plowline.operators import dashboard, performance, profiles, trips
from plowline.plans.facts import trip_fact
from plowline.plans.scope import Scope
from plowline.sources.tables import Tables

UTC = dt.timezone.utc
RANGE = TimeRange(dt.datetime(2025, 11, 1, tzinfo=UTC), dt.datetime(2026, 1, 29, tzinfo=UTC))


def test_plate_normalization_ignores_case_spaces_and_lookalike_script(spark):
    # Made-up plates for the test: Cyrillic А, В and Т stand in for Latin letters.
    df = spark.createDataFrame([("123 ав 02",), ("123AB02",), ("123 АВ02",), ("123AT02",), (None,)], "p string")
    keys = [r[0] for r in df.select(normalize_plate("p")).collect()]
    assert keys[0] == keys[1] == keys[2] == "123AB02"
    assert keys[3] == "123AT02" and keys[4] is None


def test_distinct_plate_estimates_within_five_percent(spark, sf001):
    t = Tables(spark, sf001)
    exact = (t["lpr_events"].where(F.col("plate_number").isNotNull())
             .groupBy("camera_id", F.to_date("detected_at").alias("day"))
             .agg(F.count_distinct(normalize_plate("plate_number")).alias("exact")))
    got = profiles.distinct_plates_approx(t).join(exact, ["camera_id", "day"], "inner")
    assert got.count() == exact.count()
    assert got.where(F.abs(F.col("approx_plates") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


def test_area_distinct_estimates_within_five_percent(spark, sf001):
    t = Tables(spark, sf001)
    fact = trip_fact(t, Scope.city(), RANGE, "inner")
    exact = fact.groupBy("cleaning_area_id").agg(F.count_distinct("driver_id").alias("d"),
                                                 F.count_distinct("vehicle_id").alias("v"))
    got = profiles.area_distinct_drivers_approx(t, RANGE).join(exact, "cleaning_area_id")
    bad = got.where((F.abs(F.col("approx_drivers") - F.col("d")) > 0.05 * F.col("d"))
                    | (F.abs(F.col("approx_vehicles") - F.col("v")) > 0.05 * F.col("v")))
    assert bad.count() == 0


def test_approximate_p95_rank_error_is_bounded(spark, sf001):
    t = Tables(spark, sf001)
    approx = {r["contractor_id"]: r for r in trips.trip_duration_p95_approx(t, RANGE).collect()}
    fact = (trip_fact(t, Scope.city(), RANGE, "left").where(F.col("contractor_id").isNotNull())
            .select("contractor_id", duration_micros().alias("us")).collect())
    by = {}
    for r in fact:
        by.setdefault(r["contractor_id"], []).append(r["us"] / 60_000_000.0)
    assert set(by) == set(approx)
    for key, values in by.items():
        values.sort()
        n = len(values)
        assert approx[key]["trip_count"] == n
        target = math.ceil(0.95 * n)
        value = approx[key]["p95_minutes"]
        ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, value, abs_tol=1e-9)]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_exact_percentile_matches_a_sort(spark):
    # Made-up values with a heavy repeated value, spread over many buckets.
    values = [0] * 500 + list(range(1, 400)) + [5_000_000_000] * 3 + [-7]
    df = spark.createDataFrame([(v % 3, v) for v in values], "g long, v long")
    got = {r["g"]: r["v"] for r in percentile_disc(df, ["g"], "v", 0.95).collect()}
    for g in (0, 1, 2):
        part = sorted(v for v in values if v % 3 == g)
        assert got[g] == part[math.ceil(0.95 * len(part)) - 1]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_range_predicate_reaches_the_parquet_scan(spark, sf001):
    t = Tables(spark, sf001)
    df = performance.contractor_performance(t, Scope("KGU", 11000001007), RANGE)
    plan = _plan(df)
    assert "GreaterThanOrEqual(entry_at," in plan and "LessThanOrEqual(entry_at," in plan


@pytest.mark.parametrize("build", [
    lambda t: dashboard.dashboard_stats(t, Scope.city(), RANGE),
    lambda t: performance.vehicle_kpis(t, Scope("KGU", 11000001007), RANGE),
    lambda t: trips.trip_duration_stats(t, Scope.city(), RANGE),
])
def test_batch_reports_run_without_python_functions(spark, sf001, build):
    plan = _plan(build(Tables(spark, sf001)))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_city_reports_skip_the_ticket_join_when_no_ticket_column_is_needed(spark, sf001):
    t = Tables(spark, sf001)
    plan = _plan(trips.top_drivers(t, Scope.city(), RANGE))
    assert "trips.parquet" in plan and "tickets.parquet" not in plan


def test_day_partitioned_trips_are_pruned_and_give_the_same_report(spark, sf001, scratch_dir):
    from plowline.sources.schemas import TABLE_NAMES
    folder = f"{scratch_dir}/by-day"
    for name in TABLE_NAMES:
        df = spark.read.parquet(f"{sf001}/{name}.parquet")
        if name == "trips":
            (df.withColumn("entry_date", F.to_date("entry_at")).write.mode("overwrite")
             .partitionBy("entry_date").parquet(f"{folder}/trips"))
        else:
            df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    scope = Scope("KGU", 11000001007)
    by_day = performance.contractor_performance(Tables(spark, folder), scope, RANGE)
    flat = performance.contractor_performance(Tables(spark, sf001), scope, RANGE)
    assert sorted(by_day.collect()) == sorted(flat.collect())
    plan = _plan(by_day)
    assert "PartitionFilters: [isnotnull(entry_date" in plan
