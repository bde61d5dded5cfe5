"""Catalog of the reports: job, reference SQL and which parameters each one honours.

Used by the command line (``python -m plowline``) to run a report by name and
by the tests to compare every report with its reference SQL.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from plowline import jobs
from plowline.operators import (
    contracts, dashboard, gate_events, hierarchy, integrity, multi_scope, occupancy, performance, profiles,
    rollups, sessions, statements, telemetry, trips, violations,
)
from plowline.plans import filters, scope
from plowline.plans.reports import REPORT_NAMES
from plowline.sources import events, rollup_store, tables


@dataclass(frozen=True)
class Report:
    job: Callable
    sql: str | None = None
    parameterized: bool = False


REPORTS: dict[str, Report] = {
    "tables_load": Report(jobs.tables_load, tables.TABLES_LOAD_SQL),
    "lpr_events_dedup": Report(jobs.lpr_events_dedup, events.LPR_EVENTS_DEDUP_SQL),
    "volume_events_dedup": Report(jobs.volume_events_dedup, events.VOLUME_EVENTS_DEDUP_SQL),
    "time_range_filter": Report(jobs.time_range_filter, filters.TIME_RANGE_FILTER_SQL, True),
    "entity_filter": Report(jobs.entity_filter, filters.ENTITY_FILTER_SQL, True),
    "scope_organizations": Report(jobs.scope_organizations, scope.SCOPE_ORGANIZATIONS_SQL),
    "scope_trips": Report(jobs.scope_trips, scope.SCOPE_TRIPS_SQL, True),
    "scope_tickets": Report(jobs.scope_tickets, scope.SCOPE_TICKETS_SQL, True),
    "scope_contracts": Report(jobs.scope_contracts, scope.SCOPE_CONTRACTS_SQL, True),
    "scope_rollups": Report(jobs.scope_rollups, rollups.SCOPE_ROLLUPS_SQL, True),
    "org_hierarchy_closure": Report(jobs.org_hierarchy_closure, hierarchy.ORG_HIERARCHY_CLOSURE_SQL),
    "trip_daily": Report(jobs.trip_daily, rollups.TRIP_DAILY_SQL),
    "violation_daily": Report(jobs.violation_daily, rollups.VIOLATION_DAILY_SQL),
    "contract_daily": Report(jobs.contract_daily, rollups.CONTRACT_DAILY_SQL),
    "area_daily": Report(jobs.area_daily, rollups.AREA_DAILY_SQL),
    "dashboard_stats": Report(jobs.dashboard_stats, dashboard.DASHBOARD_STATS_SQL, True),
    "area_activity": Report(jobs.area_activity, dashboard.AREA_ACTIVITY_SQL, True),
    "contractors_active": Report(jobs.contractors_active, dashboard.CONTRACTORS_ACTIVE_SQL, True),
    "contractors_idle": Report(jobs.contractors_idle, dashboard.CONTRACTORS_IDLE_SQL, True),
    "map_areas": Report(jobs.map_areas, dashboard.MAP_AREAS_SQL, True),
    "map_polygons": Report(jobs.map_polygons, dashboard.MAP_POLYGONS_SQL, True),
    "map_cameras": Report(jobs.map_cameras, dashboard.MAP_CAMERAS_SQL, True),
    "trip_series": Report(jobs.trip_series, rollups.TRIP_SERIES_SQL, True),
    "trip_volume_series": Report(jobs.trip_volume_series, rollups.TRIP_VOLUME_SERIES_SQL, True),
    "top_drivers": Report(jobs.top_drivers, trips.TOP_DRIVERS_SQL, True),
    "top_contractors": Report(jobs.top_contractors, trips.TOP_CONTRACTORS_SQL, True),
    "trip_duration_stats": Report(jobs.trip_duration_stats, trips.TRIP_DURATION_STATS_SQL, True),
    "trip_volume_stats": Report(jobs.trip_volume_stats, trips.TRIP_VOLUME_STATS_SQL, True),
    "trip_details": Report(jobs.trip_details, trips.TRIP_DETAILS_SQL, True),
    "trip_events": Report(jobs.trip_events, trips.TRIP_EVENTS_SQL),
    "trip_card": Report(jobs.trip_card, trips.TRIP_CARD_SQL, True),
    "violation_series": Report(jobs.violation_series, rollups.VIOLATION_SERIES_SQL, True),
    "violation_breakdown": Report(jobs.violation_breakdown, rollups.VIOLATION_BREAKDOWN_SQL, True),
    "violation_leaders_by_contractor": Report(
        jobs.violation_leaders_by_contractor, violations.VIOLATION_LEADERS_BY_CONTRACTOR_SQL, True),
    "violation_leaders_by_driver": Report(
        jobs.violation_leaders_by_driver, violations.VIOLATION_LEADERS_BY_DRIVER_SQL, True),
    "violation_leaders_by_camera": Report(
        jobs.violation_leaders_by_camera, violations.VIOLATION_LEADERS_BY_CAMERA_SQL, True),
    "contractor_performance": Report(
        jobs.contractor_performance, performance.CONTRACTOR_PERFORMANCE_SQL, True),
    "driver_performance": Report(jobs.driver_performance, performance.DRIVER_PERFORMANCE_SQL, True),
    "vehicle_performance": Report(jobs.vehicle_performance, performance.VEHICLE_PERFORMANCE_SQL, True),
    "driver_kpis": Report(jobs.driver_kpis, performance.DRIVER_KPIS_SQL, True),
    "vehicle_kpis": Report(jobs.vehicle_kpis, performance.VEHICLE_KPIS_SQL, True),
    "area_kpis": Report(jobs.area_kpis, performance.AREA_KPIS_SQL, True),
    "contract_progress": Report(jobs.contract_progress, contracts.CONTRACT_PROGRESS_SQL, True),
    "contract_watchlists": Report(jobs.contract_watchlists, contracts.CONTRACT_WATCHLISTS_SQL, True),
    "contract_volume_reconciliation": Report(
        jobs.contract_volume_reconciliation, contracts.CONTRACT_VOLUME_RECONCILIATION_SQL),
    "contract_volume_burnup": Report(jobs.contract_volume_burnup, contracts.CONTRACT_VOLUME_BURNUP_SQL),
    "ticket_progress": Report(jobs.ticket_progress, contracts.TICKET_PROGRESS_SQL),
    "camera_load": Report(jobs.camera_load, telemetry.CAMERA_LOAD_SQL, True),
    "polygon_load": Report(jobs.polygon_load, telemetry.POLYGON_LOAD_SQL, True),
    "technical_summary": Report(jobs.technical_summary, telemetry.TECHNICAL_SUMMARY_SQL, True),
    "camera_daily_health": Report(jobs.camera_daily_health, telemetry.CAMERA_DAILY_HEALTH_SQL),
    "camera_outage_gaps": Report(jobs.camera_outage_gaps, telemetry.CAMERA_OUTAGE_GAPS_SQL),
    "polygon_daily_capacity": Report(jobs.polygon_daily_capacity, telemetry.POLYGON_DAILY_CAPACITY_SQL),
    "contractor_performance_all_kgus": Report(
        jobs.contractor_performance_all_kgus, multi_scope.CONTRACTOR_PERFORMANCE_ALL_KGUS_SQL, True),
    "dashboard_stats_all_orgs": Report(
        jobs.dashboard_stats_all_orgs, multi_scope.DASHBOARD_STATS_ALL_ORGS_SQL, True),
    "area_service_gaps": Report(jobs.area_service_gaps, multi_scope.AREA_SERVICE_GAPS_SQL, True),
    "trip_series_by_contractor": Report(
        jobs.trip_series_by_contractor, rollups.TRIP_SERIES_BY_CONTRACTOR_SQL, True),
    "violation_breakdown_by_contractor": Report(
        jobs.violation_breakdown_by_contractor, violations.VIOLATION_BREAKDOWN_BY_CONTRACTOR_SQL, True),
    "trip_duration_p95_by_contractor": Report(
        jobs.trip_duration_p95_by_contractor, trips.TRIP_DURATION_P95_BY_CONTRACTOR_SQL, True),
    "trip_duration_p95_approx": Report(jobs.trip_duration_p95_approx, None, True),
    "daily_contractor_kpis": Report(jobs.daily_contractor_kpis, profiles.DAILY_CONTRACTOR_KPIS_SQL),
    "hourly_load_profile": Report(jobs.hourly_load_profile, profiles.HOURLY_LOAD_PROFILE_SQL, True),
    "late_arrival_profile": Report(jobs.late_arrival_profile, profiles.LATE_ARRIVAL_PROFILE_SQL),
    "distinct_plates_approx": Report(jobs.distinct_plates_approx),
    "area_distinct_drivers_approx": Report(jobs.area_distinct_drivers_approx, None, True),
    "vehicle_shift_sessions": Report(jobs.vehicle_shift_sessions, sessions.VEHICLE_SHIFT_SESSIONS_SQL),
    "reference_integrity": Report(jobs.reference_integrity, integrity.REFERENCE_INTEGRITY_SQL),
    "trip_event_integrity": Report(jobs.trip_event_integrity, integrity.TRIP_EVENT_INTEGRITY_SQL),
    "plate_mismatch_check": Report(jobs.plate_mismatch_check, integrity.PLATE_MISMATCH_CHECK_SQL),
    "trip_site_mismatch": Report(jobs.trip_site_mismatch, integrity.TRIP_SITE_MISMATCH_SQL),
    "vehicle_plate_register_match": Report(
        jobs.vehicle_plate_register_match, integrity.VEHICLE_PLATE_REGISTER_MATCH_SQL),
    "camera_direction_balance": Report(jobs.camera_direction_balance, integrity.CAMERA_DIRECTION_BALANCE_SQL),
    "site_occupancy_peaks": Report(jobs.site_occupancy_peaks, occupancy.SITE_OCCUPANCY_PEAKS_SQL),
    "vehicle_overlapping_trips": Report(jobs.vehicle_overlapping_trips, occupancy.VEHICLE_OVERLAPPING_TRIPS_SQL),
    "unrecorded_hauls": Report(jobs.unrecorded_hauls, gate_events.UNRECORDED_HAULS_SQL),
    "measured_load_trucks": Report(jobs.measured_load_trucks, gate_events.MEASURED_LOAD_TRUCKS_SQL),
    "hauls_from_sensors": Report(jobs.hauls_from_sensors, gate_events.HAULS_FROM_SENSORS_SQL),
    "photo_cleanup_list": Report(jobs.photo_cleanup_list, gate_events.PHOTO_CLEANUP_LIST_SQL),
    "haulage_statement": Report(jobs.haulage_statement, statements.HAULAGE_STATEMENT_SQL),
    "volume_sensor_drift": Report(jobs.volume_sensor_drift, statements.VOLUME_SENSOR_DRIFT_SQL),
    "trips_quarantine": Report(jobs.trips_quarantine, statements.TRIPS_QUARANTINE_SQL),
    "contract_burnup_by_agency": Report(jobs.contract_burnup_by_agency, contracts.CONTRACT_BURNUP_BY_AGENCY_SQL),
    "org_daily_scorecard": Report(jobs.org_daily_scorecard, multi_scope.ORG_DAILY_SCORECARD_SQL),
    "area_crews_by_period": Report(jobs.area_crews_by_period),
    "report_export_json": Report(jobs.report_export_json),
    "rollup_materialize": Report(jobs.rollup_materialize, rollup_store.ROLLUP_MATERIALIZE_SQL),
    "rollup_refresh_days": Report(jobs.rollup_refresh_days, rollup_store.ROLLUP_REFRESH_DAYS_SQL, True),
    "rollup_incremental_update": Report(jobs.rollup_incremental_update),
}
REPORTS.update({name: Report(getattr(jobs, name), None, True) for name in REPORT_NAMES})
