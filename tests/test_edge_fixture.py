"""A hand-sized city with six trips whose report values are worked out by hand.

Ids: trips 1-6, tickets 11-14, drivers 21-22, vehicles 31-32, cameras 41-42,
agencies 101-102, contractors 201-204, areas 301-302, contracts 401-404.
The range is 2025-01-06 00:00 to 2025-01-14 00:00 (192 hours); ``as_of`` is its end.
"""

from __future__ import annotations

import datetime as dt

import pytest

from plowline.functions.time import TimeRange
from plowline.operators import contracts, dashboard, performance, rollups, trips, violations
from plowline.plans.scope import Scope
from plowline.sources.schemas import SCHEMAS
from plowline.sources.tables import Tables


def ts(day, hour=0, minute=0):
    return dt.datetime(2025, 1, day, hour, minute, tzinfo=dt.timezone.utc)


RANGE = TimeRange(ts(6), ts(14))


def rows(name, records):
    fields = SCHEMAS[name].fieldNames()
    return [tuple(rec.get(f) for f in fields) for rec in records]


@pytest.fixture(scope="module")
def city(spark):
    def trip(i, ticket, driver, vehicle, camera, status, entry, exit_, vol):
        return dict(id=i, ticket_id=ticket, driver_id=driver, vehicle_id=vehicle, camera_id=camera,
                    polygon_id=1, status=status, entry_at=entry, exit_at=exit_,
                    detected_volume_entry=vol, created_at=entry, updated_at=entry)

    data = {
        "trips": [
            trip(1, 11, 21, 31, 41, "OK", ts(6), ts(6, 0, 30), 10.0),
            trip(2, 11, 21, 31, 41, "MISMATCH_PLATE", ts(7, 8), ts(7, 9), 20.0),
            trip(3, 13, 22, 32, 41, "OK", ts(12, 23, 50), ts(13, 0, 10), None),
            trip(4, 12, 22, 31, 42, "ROUTE_VIOLATION", ts(13, 10), None, 6.0),
            trip(5, None, None, None, None, "CAMERA_ERROR", ts(14), ts(14, 0, 40), 4.0),
            trip(6, 11, 21, 31, 41, "OK", ts(1, 12), None, 8.0),
        ],
        "tickets": [
            dict(id=11, status="IN_PROGRESS", contractor_id=201, created_by_org_id=101, cleaning_area_id=301),
            dict(id=12, status="COMPLETED", contractor_id=202, created_by_org_id=102, cleaning_area_id=302),
            dict(id=13, status="IN_PROGRESS", contractor_id=201, created_by_org_id=102, cleaning_area_id=301),
            dict(id=14, status="PLANNED", contractor_id=None, created_by_org_id=101, cleaning_area_id=302),
        ],
        "organizations": [
            dict(id=101, name="K1", type="KGU", is_active=True),
            dict(id=102, name="K2", type="KGU", is_active=True),
            dict(id=201, name="C1", type="CONTRACTOR", parent_org_id=101, is_active=True),
            dict(id=202, name="C2", type="CONTRACTOR", parent_org_id=102, is_active=True),
            dict(id=203, name="C3", type="CONTRACTOR", parent_org_id=101, is_active=True),
            dict(id=204, name="C4", type="CONTRACTOR", parent_org_id=101, is_active=False),
        ],
        "drivers": [dict(id=21, full_name="D1"), dict(id=22, full_name="D2")],
        "vehicles": [dict(id=31, plate_number="V1", body_volume_m3=20.0),
                     dict(id=32, plate_number="V2", body_volume_m3=0.0)],
        "cleaning_areas": [dict(id=301, name="A1"), dict(id=302, name="")],
        "contracts": [
            dict(id=401, name="N1", contractor_id=201, created_by_org=101, budget_total=100.0,
                 minimal_volume_m3=50.0, start_at=dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc),
                 end_at=ts(10)),
            dict(id=402, name="N2", contractor_id=201, created_by_org=101, budget_total=0.0,
                 minimal_volume_m3=50.0, start_at=dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc),
                 end_at=ts(10)),
            dict(id=403, name="N3", contractor_id=202, created_by_org=102, budget_total=100.0,
                 minimal_volume_m3=50.0, start_at=dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc),
                 end_at=ts(14)),
            dict(id=404, name="N4", contractor_id=202, created_by_org=102, budget_total=100.0,
                 minimal_volume_m3=0.0, start_at=dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc),
                 end_at=dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)),
        ],
        "contract_usage": [dict(contract_id=401, total_cost=120.0, total_volume_m3=40.0),
                           dict(contract_id=402, total_cost=10.0, total_volume_m3=50.0)],
    }
    frames = {name: spark.createDataFrame(rows(name, recs), SCHEMAS[name]) for name, recs in data.items()}
    return Tables.from_frames(spark, **frames)


def one(df):
    got = df.collect()
    assert len(got) == 1
    return got[0].asDict()


def test_dashboard_stats_city(city):
    assert one(dashboard.dashboard_stats(city, Scope.city(), RANGE)) == dict(
        active_trips=2, completed_trips=4, violations=3, tickets_in_progress=3)


def test_dashboard_stats_agency_sees_child_contractor_trip_but_not_its_ticket(city):
    assert one(dashboard.dashboard_stats(city, Scope("KGU", 101), RANGE)) == dict(
        active_trips=1, completed_trips=3, violations=1, tickets_in_progress=1)


def test_idle_contractors_skip_inactive(city):
    assert [r["id"] for r in dashboard.contractors_idle(city, Scope.city(), RANGE).collect()] == [203]


def test_week_series_has_one_row_per_monday_week(city):
    got = rollups.trip_series(rollups.trip_daily(city), city["organizations"], Scope.city(), RANGE,
                              "week", with_volume=True).collect()
    assert [(r["bucket"].day, r["count"], r["value"]) for r in got] == [(6, 3, 30.0), (13, 2, 10.0)]


def test_duration_counts_open_trips_as_zero_and_p95_is_discrete(city):
    assert one(trips.trip_duration_stats(city, Scope.city(), RANGE)) == dict(avg_minutes=30.0,
                                                                               p95_minutes=60.0)


def test_volume_stats_skip_null(city):
    assert one(trips.trip_volume_stats(city, Scope.city(), RANGE)) == dict(
        avg_volume=10.0, max_volume=20.0, min_volume=4.0)


def test_top_driver_tie_goes_to_lower_id_and_share_is_after_limit(city):
    assert one(trips.top_drivers(city, Scope.city(), RANGE, k=1)) == dict(
        id=21, name="D1", count=2, volume=30.0, share=1.0)


def test_violation_leaders_keep_unknown_driver_last(city):
    got = violations.violation_leaders(city, Scope.city(), RANGE, "driver").collect()
    assert [(r["id"], r["name"], r["count"]) for r in got] == [(21, "D1", 1), (22, "D2", 1),
                                                               (None, "Driver", 1)]


def test_area_kpis_sum_daily_distinct_drivers(city):
    got = {r["cleaning_area_id"]: r.asDict() for r in
           performance.area_kpis(rollups.area_daily(city), city, Scope.city(), RANGE).collect()}
    a1 = got[301]
    assert (a1["trip_count"], a1["active_drivers"]) == (3, 3)
    assert a1["avg_interval_hours"] == pytest.approx(56.055556, abs=1e-6)
    assert a1["idle_hours"] == pytest.approx(23.833333, abs=1e-6)
    assert got[302]["name"] == "Cleaning area"


def test_vehicle_fill_and_idle(city):
    got = {r["vehicle_id"]: r for r in performance.vehicle_performance(city, Scope.city(), RANGE).collect()}
    assert got[31]["avg_fill_rate"] == pytest.approx(0.6) and got[31]["idle_hours"] == 187.5
    assert got[32]["avg_fill_rate"] == 0.0 and got[32]["idle_hours"] == 190.5


def test_driver_register_has_one_row_per_driver_and_contractor(city):
    got = sorted((r["driver_id"], r["contractor_id"], r["trip_count"])
                 for r in performance.driver_kpis(city, Scope.city(), RANGE).collect())
    assert got == [(21, 201, 2), (22, 201, 1), (22, 202, 1)]


def test_contract_progress_status_and_outcome(city):
    got = {r["contract_id"]: r for r in contracts.contract_progress(city, Scope.city(), ts(14)).collect()}
    assert (got[401]["ui_status"], got[401]["result"]) == ("EXPIRED", "FAIL")
    assert (got[401]["budget_progress"], got[401]["volume_progress"]) == (1.2, 0.8)
    assert (got[402]["ui_status"], got[402]["result"], got[402]["budget_progress"],
            got[402]["volume_progress"]) == ("EXPIRED", "SUCCESS", 0.0, 1.0)
    assert (got[403]["ui_status"], got[403]["result"], got[403]["total_cost"]) == ("ACTIVE", "NONE", 0.0)
    assert (got[404]["ui_status"], got[404]["result"], got[404]["volume_progress"]) == ("PLANNED", "NONE", 0.0)


def test_empty_inputs_give_zero_rows(spark):
    empty = Tables.from_frames(spark)
    assert one(dashboard.dashboard_stats(empty, Scope.city(), RANGE)) == dict(
        active_trips=0, completed_trips=0, violations=0, tickets_in_progress=0)
    assert one(trips.trip_duration_stats(empty, Scope.city(), RANGE)) == dict(avg_minutes=0.0,
                                                                                p95_minutes=0.0)
    assert one(trips.trip_volume_stats(empty, Scope.city(), RANGE)) == dict(
        avg_volume=0.0, max_volume=0.0, min_volume=0.0)
