"""The ten reports a caller can open, each a bundle of report sections.

A report resolves the caller's role and organization to a scope (a denied
role raises :class:`~plowline.plans.scope.AccessDenied` before any data is
read), normalizes the range, and returns one row per section with the
section's rows as a JSON array (see :mod:`plowline.sources.export`).  Sections
keep the order their report defines (series ascending, leaderboards by count);
sections without one are ordered by their key so documents are reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plowline.operators import contracts, dashboard, performance, rollups, telemetry, trips, violations
from plowline.plans.params import JobParams
from plowline.plans.scope import NO_TECHNICAL_REPORT, AccessDenied
from plowline.sources.export import assemble, section_payload
from plowline.sources.tables import Tables

REPORT_NAMES = (
    "dashboard_report", "trips_report", "trip_card_report", "violations_report",
    "performance_report", "contracts_report", "areas_report", "drivers_report",
    "vehicles_report", "technical_report",
)


def _desc(c: str):
    return -F.col(c)


def _nulls_last(c: str):
    return [F.col(c).isNull(), F.col(c)]


def _leader_order(count: str, key: str):
    return [_desc(count), *_nulls_last(key)]


def _range_section(tables: Tables, rng) -> DataFrame:
    one = tables.spark.range(1).select(F.lit(rng.start).alias("from_ts"), F.lit(rng.end).alias("to_ts"))
    return section_payload("range", one)


def build_report(name: str, tables: Tables, params: JobParams) -> DataFrame:
    """The (section, payload) rows of report ``name`` for the caller described by ``params``."""
    if name not in REPORT_NAMES:
        raise KeyError(f"unknown report {name!r}")
    scope = params.scope()
    if name == "technical_report" and params.role in NO_TECHNICAL_REPORT:
        raise AccessDenied(f"role {params.role!r} may not open the technical report")
    if scope.type == "TECHNICAL" and name not in ("dashboard_report", "technical_report"):
        raise AccessDenied(f"a technical scope may not open {name}")
    rng = params.time_range(tables)
    spark = tables.spark
    orgs = tables["organizations"]
    s: list[DataFrame] = []

    if name == "dashboard_report":
        if scope.type != "TECHNICAL":
            as_of = params.resolved_as_of(tables)
            s += [
                section_payload("stats", dashboard.dashboard_stats(tables, scope, rng)),
                section_payload("areas", dashboard.area_activity(tables, scope, rng),
                                _nulls_last("cleaning_area_id")),
                section_payload("contractors_active", dashboard.contractors_active(tables, scope, rng),
                                _leader_order("count", "id")),
                section_payload("contractors_idle", dashboard.contractors_idle(tables, scope, rng),
                                [F.col("id")]),
                section_payload("contracts", contracts.contract_progress(tables, scope, as_of),
                                [F.col("contract_id")]),
                section_payload("map_areas", dashboard.map_areas(tables, scope, rng), _nulls_last("id")),
                section_payload("map_polygons", dashboard.map_polygons(tables, scope, rng), [F.col("id")]),
                section_payload("map_cameras", dashboard.map_cameras(tables, scope, rng), [F.col("id")]),
            ]
        s += [section_payload("cameras", telemetry.camera_load(tables, scope, rng), [F.col("camera_id")]),
              _range_section(tables, rng)]
    elif name == "trips_report":
        g, c, d = params.series_grain, params.contractor_id, params.driver_id
        daily = rollups.trip_totals(tables, rng, scope, c, d)
        s += [
            section_payload("series", rollups.trip_series(daily, orgs, scope, rng, g, c, d), [F.col("bucket")]),
            section_payload("volume_series",
                            rollups.trip_series(daily, orgs, scope, rng, g, c, d, with_volume=True),
                            [F.col("bucket")]),
            section_payload("top_drivers", trips.top_drivers(tables, scope, rng), _leader_order("count", "id")),
            section_payload("top_contractors", trips.top_contractors(tables, scope, rng),
                            _leader_order("count", "id")),
            section_payload("duration", trips.trip_duration_stats(tables, scope, rng)),
            section_payload("volume", trips.trip_volume_stats(tables, scope, rng)),
        ]
    elif name == "trip_card_report":
        wanted = _wanted_trip(tables, params)
        s.append(section_payload("card", trips.trip_card(tables, scope, wanted), [F.col("trip_id")]))
    elif name == "violations_report":
        daily = rollups.daily_totals(tables, rng, scope, only_violations=True)
        s += [
            section_payload("series", rollups.violation_series(daily, orgs, scope, rng, params.series_grain),
                            [F.col("bucket")]),
            section_payload("breakdown", rollups.violation_breakdown(daily, orgs, scope, rng),
                            [_desc("count"), *_nulls_last("type")]),
            section_payload("by_contractor", violations.violation_leaders(tables, scope, rng, "contractor"),
                            _leader_order("count", "id")),
            section_payload("by_driver", violations.violation_leaders(tables, scope, rng, "driver"),
                            _leader_order("count", "id")),
            section_payload("by_camera", violations.violation_leaders(tables, scope, rng, "camera"),
                            _leader_order("error_events", "camera_id")),
        ]
    elif name == "performance_report":
        s += [
            section_payload("contractors", performance.contractor_performance(tables, scope, rng),
                            _leader_order("trip_count", "contractor_id")),
            section_payload("drivers", performance.driver_performance(tables, scope, rng),
                            _leader_order("trip_count", "driver_id")),
            section_payload("vehicles", performance.vehicle_performance(tables, scope, rng),
                            _leader_order("trip_count", "vehicle_id")),
        ]
    elif name == "contracts_report":
        as_of = params.resolved_as_of(tables)
        s.append(section_payload("contracts", contracts.contract_progress(tables, scope, as_of),
                                 [F.col("contract_id")]))
        lists = contracts.contract_watchlists(tables, scope, as_of)
        for list_name in ("top_budget", "at_risk", "budget_issues"):
            rows = lists.where(F.col("list") == list_name)
            s.append(section_payload(list_name, rows, [F.col("rank")], leave_out=("list", "rank")))
    elif name == "areas_report":
        s.append(section_payload("areas", performance.area_kpis(rollups.live_rollup(tables, "area_daily", rng), tables, scope, rng),
                                 _nulls_last("cleaning_area_id")))
    elif name == "drivers_report":
        s.append(section_payload(
            "drivers", performance.driver_kpis(tables, scope, rng, params.contractor_id, params.driver_id),
            [F.col("driver_id"), *_nulls_last("contractor_id")]))
    elif name == "vehicles_report":
        s.append(section_payload(
            "vehicles", performance.vehicle_kpis(tables, scope, rng, params.contractor_id),
            [F.col("vehicle_id"), *_nulls_last("contractor_id")]))
    elif name == "technical_report":
        s += [
            section_payload("cameras", telemetry.camera_load(tables, scope, rng), [F.col("camera_id")]),
            section_payload("polygons", telemetry.polygon_load(tables, rng), [F.col("polygon_id")]),
            section_payload("summary", telemetry.technical_summary(tables, scope, rng)),
        ]
    return assemble(spark, s)


def _wanted_trip(tables: Tables, params: JobParams) -> DataFrame:
    """The requested trip id; by default the most recently entered trip."""
    if params.trip_id is not None:
        return tables.spark.createDataFrame([(params.trip_id,)], "id bigint")
    newest = tables["trips"].orderBy(F.desc("entry_at"), F.desc("id")).limit(1)
    return newest.select("id")
