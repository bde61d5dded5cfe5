"""A made-up week of six trips, with camera events and contracts, whose reports are worked out by hand.

Agency 1 has the contractors 11 and 13 (inactive), agency 2 has 12.  The range is
2025-01-06 (a Monday) to 2025-01-14, 192 hours; trip 6 and plate read 104 lie after it.
"""

from __future__ import annotations

import datetime as dt

import pytest

from plowline.functions.time import TimeRange
from plowline.operators import contracts, dashboard, performance, rollups, telemetry, trips, violations
from plowline.plans.filters import entity_filter
from plowline.plans.scope import Scope, scope_contracts, scope_organizations, scope_rollups
from plowline.sources.schemas import SCHEMAS
from plowline.sources.tables import Tables


def at(day, hour=0, minute=0, second=0):
    return dt.datetime(2025, 1, day, hour, minute, second, tzinfo=dt.timezone.utc)


RANGE = TimeRange(at(6), at(14))
CITY, NORTH, SOUTH = Scope.city(), Scope("KGU", 1), Scope("KGU", 2)


def _trip(number, ticket, driver, vehicle, camera, site, status, entry, minutes, volume, **events):
    left = None if minutes is None else entry + dt.timedelta(minutes=minutes)
    return dict(id=number, ticket_id=ticket, driver_id=driver, vehicle_id=vehicle, camera_id=camera, polygon_id=site,
                status=status, entry_at=entry, exit_at=left, detected_volume_entry=volume, created_at=entry,
                updated_at=entry, **events)


def _contract(number, contractor, agency, budget, least, end):
    return dict(id=number, name=f"N{number}", contractor_id=contractor, created_by_org=agency, budget_total=budget,
                minimal_volume_m3=least, start_at=at(1), end_at=end)


ROWS = {
    "organizations": [
        dict(id=1, name="North", type="KGU", is_active=True),
        dict(id=2, name="South", type="KGU", is_active=True),
        dict(id=11, name="Alpha", type="CONTRACTOR", parent_org_id=1, is_active=True),
        dict(id=12, name=None, type="CONTRACTOR", parent_org_id=2, is_active=True),
        dict(id=13, name="Closed", type="CONTRACTOR", parent_org_id=1, is_active=False),
        dict(id=31, name="Dump", type="LANDFILL", is_active=True),
    ],
    "drivers": [dict(id=21, full_name="Ann"), dict(id=22, full_name=None)],
    "vehicles": [dict(id=61, plate_number="111", body_volume_m3=10.0), dict(id=62, plate_number=None, body_volume_m3=0.0)],
    "polygons": [dict(id=51, name="East"), dict(id=52, name="West")],
    "cameras": [dict(id=41, name="Gate", polygon_id=51), dict(id=42), dict(id=43, name="Spare", polygon_id=52)],
    "cleaning_areas": [dict(id=71, name="Centre", geometry="{}")],
    "contracts": [
        _contract(91, 11, 1, 100.0, 50.0, at(10)), _contract(92, 12, 2, 100.0, 50.0, at(10)),
        _contract(93, 11, 1, 100.0, 10.0, at(31)), _contract(94, 11, 1, 0.0, 10.0, at(31)),
    ],
    "contract_usage": [
        dict(contract_id=91, total_cost=150.0, total_volume_m3=20.0), dict(contract_id=92, total_cost=50.0, total_volume_m3=5.0),
        dict(contract_id=93, total_cost=150.0, total_volume_m3=20.0),
    ],
    "tickets": [
        dict(id=81, name="T81", status="IN_PROGRESS", contractor_id=11, created_by_org_id=1, cleaning_area_id=71, contract_id=91),
        dict(id=82, name="T82", status="COMPLETED", contractor_id=12, created_by_org_id=2, cleaning_area_id=72, contract_id=92),
        dict(id=83, name="T83", status="PLANNED", contractor_id=13, created_by_org_id=2, cleaning_area_id=71),
    ],
    "trips": [
        _trip(1, 81, 21, 61, 41, 51, "OK", at(6, 8), 30, 8.0, entry_lpr_event_id=101, exit_lpr_event_id=102, entry_volume_event_id=201),
        _trip(2, 81, 22, 61, 41, 51, "CAMERA_ERROR", at(6, 20), 10, None, entry_lpr_event_id=999),
        _trip(3, 82, 21, 62, 42, 51, "MISMATCH_PLATE", at(7, 9), None, 5.0),
        _trip(4, 83, 21, 62, 41, 99, "ROUTE_VIOLATION", at(8, 10), 60, 3.0),
        _trip(5, None, None, None, None, 52, "OK", at(9), 5, 2.0),
        _trip(6, 81, 21, 61, 41, 51, "CAMERA_ERROR", at(20), 5, 100.0),
    ],
    "lpr_events": [
        dict(id=101, camera_id=41, detected_at=at(6, 8), photo_url="later", created_at=at(6, 8, 5)),
        dict(id=101, camera_id=41, detected_at=at(6, 8), photo_url="first", created_at=at(6, 8, 1)),
        dict(id=102, camera_id=41, detected_at=at(6, 8, 30), created_at=at(6, 8, 31)),
        dict(id=103, camera_id=42, detected_at=at(7, 9), created_at=at(7, 9)),
        dict(id=104, camera_id=41, detected_at=at(20), created_at=at(20)),
    ],
    "volume_events": [
        dict(id=201, camera_id=41, volume_m3=8.0, detected_at=at(6, 8, 0, 30), created_at=at(6, 8, 1)),
        dict(id=202, camera_id=42, volume_m3=1.0, detected_at=at(10, 12), created_at=at(10, 12)),
    ],
}


@pytest.fixture(scope="module")
def city(spark):
    return Tables.from_frames(spark, **{
        name: spark.createDataFrame([tuple(row.get(column) for column in SCHEMAS[name].fieldNames()) for row in rows], SCHEMAS[name])
        for name, rows in ROWS.items()
    })


def got(df, *columns):
    """The rows as tuples, in a fixed order."""
    return sorted((tuple(row) for row in df.select(*columns or df.columns).collect()), key=str)


def in_order(df, *columns):
    return [tuple(row) for row in df.select(*columns).collect()]


def test_camera_load_counts_each_event_once(city):
    assert got(telemetry.camera_load(city, CITY, RANGE)) == [
        (41, "Gate", 51, "East", 2, 1, 1, pytest.approx(1 / 3)),
        (42, "Camera", None, None, 1, 1, 1, 0.5),
        (43, "Spare", 52, "West", 0, 0, 0, 0.0),
    ]


def test_contractor_sees_cameras_of_its_own_trips(city):
    assert got(telemetry.camera_load(city, Scope("CONTRACTOR", 12), RANGE), "camera_id", "lpr_events") == [(42, 1)]


def test_sites_without_trips_are_listed_with_zeros(city):
    assert got(telemetry.polygon_load(city, TimeRange(at(6), at(8)))) == [(51, "East", 3, 13.0, 2), (52, "West", 0, 0.0, 0)]


def test_technical_summary(city):
    assert got(telemetry.technical_summary(city, CITY, RANGE).selectExpr(
        "total_events", "error_rate", "event_frequency_per_hour", "unix_seconds(last_event_at)")) == [
        (5, 0.4, pytest.approx(5 / 192), int(at(10, 12).timestamp()))]


def test_map_layers(city):
    assert got(dashboard.map_cameras(city, CITY, RANGE)) == [(41, "Gate", 2, 2), (42, None, 1, 1), (43, "Spare", 0, 0)]
    assert got(dashboard.map_polygons(city, CITY, RANGE)) == [(51, "East", 3, 13.0), (52, "West", 1, 2.0), (99, "Polygon", 1, 3.0)]
    assert got(dashboard.map_areas(city, CITY, RANGE)) == [(71, True, False, True, 1.0), (72, True, True, True, pytest.approx(1 / 3))]


def test_top_contractors(city):
    assert in_order(trips.top_contractors(city, CITY, RANGE), "id", "name", "count", "volume", "share") == [
        (11, "Alpha", 2, 8.0, 0.5), (12, "Contractor", 1, 5.0, 0.25), (13, "Closed", 1, 3.0, 0.25)]


def test_contractor_performance(city):
    assert in_order(performance.contractor_performance(city, CITY, RANGE), "*") == [
        (11, "Alpha", 2, 8.0, 0.5, 2, 0.2), (12, "Contractor", 1, 5.0, 1.0, 1, 0.1), (13, "Closed", 1, 3.0, 1.0, 1, 0.1)]


def test_driver_performance(city):
    assert in_order(performance.driver_performance(city, CITY, RANGE), "*") == [
        (21, "Ann", 3, pytest.approx(16 / 3), pytest.approx(2 / 3), 30.0), (22, "Driver", 1, 0.0, 1.0, 10.0)]


def test_vehicle_register(city):
    columns = ("vehicle_id", "contractor_id", "plate_number", "contractor_name", "trip_count", "avg_fill_rate", "violation_rate", "idle_hours")
    assert got(performance.vehicle_kpis(city, CITY, RANGE), *columns) == [
        (61, 11, "111", "Alpha", 2, 0.8, 0.5, 172.0), (62, 12, "Vehicle", None, 1, 0.0, 1.0, 159.0),
        (62, 13, "Vehicle", "Closed", 1, 0.0, 1.0, 134.0)]


def test_an_area_missing_from_the_register_has_no_name(city):
    assert got(performance.area_kpis(rollups.area_daily(city), city, CITY, RANGE), "cleaning_area_id", "name", "geometry_geojson") == [
        (71, "Centre", "{}"), (72, None, None)]


def test_watchlists(city):
    lists = got(contracts.contract_watchlists(city, CITY, at(14)), "list", "rank", "contract_id")
    assert lists == [
        ("at_risk", 1, 92), ("at_risk", 2, 91), ("budget_issues", 1, 91), ("budget_issues", 2, 93),
        ("top_budget", 1, 91), ("top_budget", 2, 93), ("top_budget", 3, 92), ("top_budget", 4, 94)]
    assert got(contracts.contract_watchlists(city, SOUTH, at(14), k=1), "list", "contract_id") == [("at_risk", 92), ("top_budget", 92)]


def test_trip_events_take_the_copy_received_first(city):
    events = {row["trip_id"]: row for row in trips.trip_events(city).collect()}
    first = events[1]
    assert (first["entry_lpr"]["event_id"], first["entry_lpr"]["camera_id"], first["entry_lpr"]["photo_url"]) == (101, 41, "first")
    assert (first["exit_lpr"]["event_id"], first["entry_volume"]["event_id"], first["exit_volume"]) == (102, 201, None)
    assert sorted(events) == [1, 2, 3, 4, 5, 6] and events[2]["entry_lpr"] is None


def test_trip_details_of_wanted_trips_in_scope(city, spark):
    wanted = spark.createDataFrame([(1,), (3,), (5,), (1000,)], "id long")
    columns = ("trip_id", "ticket_name", "driver_name", "vehicle_plate", "contractor_name")
    assert got(trips.trip_details(city, CITY, wanted), *columns) == [
        (1, "T81", "Ann", "111", "Alpha"), (3, "T82", "Ann", None, None), (5, None, None, None, None)]
    assert got(trips.trip_details(city, SOUTH, wanted), "trip_id") == [(3,)]


def test_violations_by_day_week_and_type(city):
    daily = rollups.violation_daily(city)
    series = lambda grain: [(row["bucket"].day, row["count"]) for row in
                            rollups.violation_series(daily, city["organizations"], CITY, RANGE, grain).collect()]
    assert series("day") == [(6, 1), (7, 1), (8, 1)] and series("week") == [(6, 3)]
    third = pytest.approx(1 / 3)
    assert in_order(rollups.violation_breakdown(daily, city["organizations"], CITY, RANGE), "*") == [
        ("CAMERA_ERROR", 1, third), ("MISMATCH_PLATE", 1, third), ("ROUTE_VIOLATION", 1, third)]
    assert in_order(rollups.violation_breakdown(daily, city["organizations"], NORTH, RANGE), "*") == [("CAMERA_ERROR", 1, 1.0)]


def test_violation_leaders(city):
    assert in_order(violations.violation_leaders(city, CITY, RANGE, "camera"), "camera_id", "camera_name", "error_events") == [
        (41, "Gate", 2), (42, "Camera", 1)]
    assert in_order(violations.violation_leaders(city, CITY, RANGE, "contractor", k=2), "id", "name", "count", "share") == [
        (11, "Alpha", 1, 0.5), (12, "Contractor", 1, 0.5)]


def test_daily_rollups_of_violations_and_contracts(city):
    day = "day(bucket)"
    assert got(rollups.violation_daily(city).selectExpr(day, "contractor_id", "driver_id", "violation_type", "violation_count")) == [
        (20, 11, 21, "CAMERA_ERROR", 1), (6, 11, 22, "CAMERA_ERROR", 1), (7, 12, 21, "MISMATCH_PLATE", 1), (8, 13, 21, "ROUTE_VIOLATION", 1)]
    assert got(rollups.contract_daily(city).selectExpr(day, "contract_id", "total_trips", "total_volume_m3", "violation_count")) == [
        (20, 91, 1, 100.0, 1), (6, 91, 2, 8.0, 1), (7, 92, 1, 5.0, 1), (8, None, 1, 3.0, 1)]


def test_scopes(city):
    assert got(scope_organizations(city["organizations"])) == sorted(
        [(1, 1), (2, 2), (11, 11), (12, 12), (13, 13), (31, 31), (1, 11), (2, 12)], key=str)
    seen = {scope: [number for number, in got(scope_contracts(city["contracts"], scope), "id")]
            for scope in (CITY, NORTH, Scope("CONTRACTOR", 12), Scope.technical())}
    assert list(seen.values()) == [[91, 92, 93, 94], [91, 93, 94], [92], []]
    daily = rollups.trip_daily(city)
    counts = [scope_rollups(daily, scope, city["organizations"]).agg({"total_trips": "sum"}).first()[0]
              for scope in (CITY, NORTH, SOUTH, Scope("CONTRACTOR", 13), Scope.technical())]
    assert counts == [6, 3, 2, 1, None]


def test_entity_filters_hold_together(city):
    assert got(entity_filter(city, contractor_id=11), "id") == [(1,), (2,), (6,)]
    assert got(entity_filter(city, contractor_id=11, driver_id=22)) == [(2, 11, 22)]
    with pytest.raises(ValueError):
        entity_filter(city)
