"""Scope rules, role mapping and laws every report keeps."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plowline import jobs
from plowline.plans.filters import entity_filter
from plowline.functions.time import TimeRange, normalize_grain, normalize_range
from plowline.operators import dashboard, rollups
from plowline.plans.params import JobParams
from plowline.plans.reports import build_report
from plowline.plans.scope import AccessDenied, Scope, ScopeError, resolve_role, scope_trips
from plowline.sources.tables import Tables

UTC = dt.timezone.utc
RANGE = TimeRange(dt.datetime(2026, 1, 5, 12, tzinfo=UTC), dt.datetime(2026, 3, 1, tzinfo=UTC))
AGENCY = 11000001007


def test_invalid_scopes_are_rejected():
    with pytest.raises(ScopeError):
        Scope("REGION", 1)
    with pytest.raises(ScopeError):
        Scope("KGU")
    with pytest.raises(ScopeError):
        Scope("CONTRACTOR", None)


def test_roles_map_to_scopes_and_drivers_are_denied():
    assert resolve_role("AKIMAT_USER", 5) == Scope.city()
    assert resolve_role("KGU_ZKH_ADMIN", 5) == Scope("KGU", 5)
    assert resolve_role("TOO_ADMIN", 5) == Scope("CONTRACTOR", 5)
    assert resolve_role("LANDFILL_ADMIN", 5) == Scope("CONTRACTOR", 5)
    for role in ("DRIVER", "SOMEONE"):
        with pytest.raises(AccessDenied):
            resolve_role(role, 5)


def test_denied_roles_read_nothing(spark, sf001):
    with pytest.raises(AccessDenied):
        jobs.dashboard_stats(spark, sf001, JobParams(role="DRIVER", org_id=1))
    tables = Tables(spark, sf001)
    with pytest.raises(AccessDenied):
        build_report("technical_report", tables, JobParams(role="CONTRACTOR_ADMIN", org_id=1))
    with pytest.raises(AccessDenied):
        build_report("technical_report", tables, JobParams(role="CONTRACTOR_ADMIN", scope_override=Scope.technical()))
    with pytest.raises(AccessDenied):
        build_report("trips_report", tables, JobParams(scope_override=Scope.technical()))


def test_ranges_are_served_whole(spark, sf001):
    """Neither a long range nor a missing one leaves trips out."""
    trips = Tables(spark, sf001)["trips"].count()
    season = JobParams(start=dt.datetime(2025, 11, 1, tzinfo=UTC), end=dt.datetime(2026, 4, 1, tzinfo=UTC))
    assert jobs.time_range_filter(spark, sf001, season).count() == trips
    assert jobs.time_range_filter(spark, sf001, JobParams()).count() == trips


def test_entity_filter_needs_a_filter(spark, sf001):
    with pytest.raises(ValueError):
        entity_filter(Tables(spark, sf001))


def test_results_of_earlier_runs_stay_readable(spark, sf001):
    first = jobs.volume_events_dedup(spark, sf001)
    jobs.volume_events_dedup(spark, sf001)
    assert first.count() > 0
    city = jobs.performance_report(spark, sf001, JobParams())
    jobs.performance_report(spark, sf001, JobParams(role="KGU_ZKH_ADMIN", org_id=AGENCY))
    assert city.count() > 0


def test_range_normalization_rules():
    as_of = dt.datetime(2026, 3, 1, tzinfo=UTC)
    assert normalize_range(None, None, as_of) == TimeRange(as_of - dt.timedelta(days=7), as_of)
    assert normalize_range(as_of + dt.timedelta(days=1), as_of, as_of).start == as_of - dt.timedelta(hours=24)
    long = normalize_range(dt.datetime(2025, 1, 1, tzinfo=UTC), as_of, as_of)
    assert long.start == dt.datetime(2025, 1, 1, tzinfo=UTC)
    assert normalize_range(long.start, as_of, as_of, max_days=90).start == as_of - dt.timedelta(days=90)
    assert normalize_grain("quarter") == "day" and normalize_grain("week") == "week"


@pytest.mark.parametrize("scope", [Scope("KGU", AGENCY), Scope("CONTRACTOR", 11000001035),
                                   Scope.technical()])
def test_scoped_trips_are_a_subset_of_city_trips(spark, sf001, scope):
    t = Tables(spark, sf001)
    city = scope_trips(t["trips"], t["tickets"], t["organizations"], Scope.city()).select("id")
    part = scope_trips(t["trips"], t["tickets"], t["organizations"], scope).select("id")
    assert part.subtract(city).count() == 0
    assert part.count() <= city.count()


@pytest.mark.parametrize("scope", [Scope.city(), Scope("KGU", AGENCY)])
def test_active_and_idle_contractors_are_disjoint_and_shares_sum_to_one(spark, sf001, scope):
    t = Tables(spark, sf001)
    active = dashboard.contractors_active(t, scope, RANGE)
    idle = dashboard.contractors_idle(t, scope, RANGE)
    assert active.join(idle, "id", "inner").count() == 0
    assert active.agg(F.sum("share")).first()[0] == pytest.approx(1.0)


def test_largest_heat_is_one(spark, sf001):
    t = Tables(spark, sf001)
    assert dashboard.area_activity(t, Scope.city(), RANGE).agg(F.max("trip_heat")).first()[0] == 1.0


def test_day_week_and_month_totals_agree(spark, sf001):
    t = Tables(spark, sf001)
    daily = rollups.trip_daily(t)
    totals = {grain: rollups.trip_series(daily, t["organizations"], Scope("KGU", AGENCY), RANGE, grain)
              .agg(F.sum("count")).first()[0] for grain in ("day", "week", "month")}
    assert len(set(totals.values())) == 1


def test_rollup_totals_equal_trip_count(spark, sf001):
    t = Tables(spark, sf001)
    assert rollups.trip_daily(t).agg(F.sum("total_trips")).first()[0] == t["trips"].count()


def test_job_parameters_come_from_spark_settings(spark):
    settings = {"plowline.role": "CONTRACTOR_ADMIN", "plowline.org_id": "11000001028",
                "plowline.start": "2026-01-05T12:00:00Z", "plowline.end": "2026-02-01T00:00:00Z",
                "plowline.grain": "month", "plowline.days": "2026-01-30, 2026-01-31",
                "plowline.rebuild": "true"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        params = JobParams.from_conf(spark)
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert params.scope() == Scope("CONTRACTOR", 11000001028)
    assert params.start == dt.datetime(2026, 1, 5, 12, tzinfo=UTC)
    assert params.series_grain == "month" and params.rebuild
    assert params.days == (dt.date(2026, 1, 30), dt.date(2026, 1, 31))
    assert JobParams.from_conf(spark) == JobParams()


def test_bucket_entry_range_matches_day_bucket_rule():
    from plowline.operators.rollups import bucket_entries
    midnight = dt.datetime(2026, 1, 5, tzinfo=UTC)
    got = bucket_entries(TimeRange(midnight, dt.datetime(2026, 1, 7, 9, 30, tzinfo=UTC)))
    assert got.start == midnight
    assert got.end == dt.datetime(2026, 1, 7, 23, 59, 59, 999999, tzinfo=UTC)
    assert bucket_entries(TimeRange(midnight + dt.timedelta(hours=12), midnight + dt.timedelta(days=3))).start \
        == midnight + dt.timedelta(days=1)
