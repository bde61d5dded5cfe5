"""Report jobs: one function per report, taking a SparkSession and the tables folder.

Each job opens the domain tables under ``tables_dir`` (see
:func:`plowline.sources.tables.load_tables`), resolves its parameters
(:class:`plowline.plans.params.JobParams`, from the arguments or from
``plowline.*`` Spark settings) and returns a lazy DataFrame; nothing is
computed until the caller writes or collects it.  Jobs that maintain stored
tables (rollups, deduplicated events, streams) write under ``output_dir``,
which defaults to a folder below the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plowline.functions.time import TimeRange
from plowline.operators import (
    contracts, dashboard, gate_events, hierarchy, integrity, multi_scope, occupancy, performance, profiles,
    rollups, sessions, statements, telemetry, trips, violations,
)
from plowline.plans import filters
from plowline.plans import scope as scopes
from plowline.plans.params import JobParams
from plowline.plans.scope import Scope
from plowline.plans.reports import build_report
from plowline.sources.checked_trips import quarantined_trips, store_checked_trips
from plowline.sources.events import lpr_events_dedup as _lpr_dedup
from plowline.sources.export import read_rows_json, write_report, write_rows_json
from plowline.sources.rollup_store import RollupStore, store_root
from plowline.sources.events import volume_events_dedup as _volume_dedup
from plowline.sources.tables import Tables, load_tables
from plowline.sources.tables import tables_load as _tables_load


@dataclass
class JobContext:
    spark: SparkSession
    tables: Tables
    params: JobParams
    scope: Scope
    _rng: TimeRange | None = field(default=None, repr=False)

    @property
    def rng(self) -> TimeRange:
        """The normalized range; resolving a default end reads the newest trip once."""
        if self._rng is None:
            self._rng = self.params.time_range(self.tables)
        return self._rng


def prepare(spark: SparkSession) -> None:
    """Day buckets and weeks are UTC: pin the session time zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def context(spark: SparkSession, tables_dir: str, params: JobParams | None = None) -> JobContext:
    prepare(spark)
    params = params or JobParams.from_conf(spark)
    scope = params.scope()
    tables = Tables(spark, tables_dir)
    return JobContext(spark, tables, params, scope)


def _as_of(ctx: JobContext):
    return ctx.params.resolved_as_of(ctx.tables)


# --- sources -------------------------------------------------------------------------------

def tables_load(spark: SparkSession, tables_dir: str, params: JobParams | None = None) -> DataFrame:
    prepare(spark)
    return _tables_load(spark, tables_dir)


def _stored_table(spark: SparkSession, tables_dir: str, name: str, rows: DataFrame) -> DataFrame:
    """Write ``rows`` as the table ``name`` in a folder of this run and read it back.

    Results of earlier runs stay readable.
    """
    path = f"{store_root(spark, tables_dir, 'tables')}/{name}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def lpr_events_dedup(spark: SparkSession, tables_dir: str, params: JobParams | None = None) -> DataFrame:
    """One row per plate read (earliest-received copy), stored as a table."""
    prepare(spark)
    rows = _lpr_dedup(load_tables(spark, tables_dir)["lpr_events"])
    return _stored_table(spark, tables_dir, "lpr_events_dedup", rows)


def volume_events_dedup(spark: SparkSession, tables_dir: str, params: JobParams | None = None) -> DataFrame:
    """One row per load measurement (earliest-received copy), stored as a table."""
    prepare(spark)
    rows = _volume_dedup(load_tables(spark, tables_dir)["volume_events"])
    return _stored_table(spark, tables_dir, "volume_events_dedup", rows)


# --- filters and scope ------------------------------------------------------------------------

def time_range_filter(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    return ctx.tables.in_range("trips", "entry_at", ctx.rng)


def entity_filter(spark, tables_dir, params=None):
    """Trips of the given contractor and driver; without either, those of the busiest contractor."""
    ctx = context(spark, tables_dir, params)
    contractor, driver = ctx.params.contractor_id, ctx.params.driver_id
    if contractor is None and driver is None:
        contractor = filters.busiest_contractor(ctx.tables)
    return filters.entity_filter(ctx.tables, contractor, driver)


def scope_organizations(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    return scopes.scope_organizations(ctx.tables["organizations"])


def scope_trips(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    t = ctx.tables
    return scopes.scope_trips(t["trips"], t["tickets"], t["organizations"], ctx.scope).select("id")


def scope_tickets(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    return scopes.scope_tickets(ctx.tables["tickets"], ctx.scope).select("id")


def scope_contracts(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    return scopes.scope_contracts(ctx.tables["contracts"], ctx.scope).select("id")


def scope_rollups(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    return scopes.scope_rollups(rollups.trip_daily(ctx.tables), ctx.scope, ctx.tables["organizations"])


def org_hierarchy_closure(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    return hierarchy.org_hierarchy_closure(ctx.tables["organizations"])


# --- rollups -----------------------------------------------------------------------------------

def trip_daily(spark, tables_dir, params=None):
    return rollups.trip_daily(context(spark, tables_dir, params).tables)


def violation_daily(spark, tables_dir, params=None):
    return rollups.violation_daily(context(spark, tables_dir, params).tables)


def contract_daily(spark, tables_dir, params=None):
    return rollups.contract_daily(context(spark, tables_dir, params).tables)


def area_daily(spark, tables_dir, params=None):
    return rollups.area_daily(context(spark, tables_dir, params).tables)


# --- dashboard and map ---------------------------------------------------------------------------

def dashboard_stats(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    return dashboard.dashboard_stats(ctx.tables, ctx.scope, ctx.rng)


def area_activity(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    return dashboard.area_activity(ctx.tables, ctx.scope, ctx.rng)


def contractors_active(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    return dashboard.contractors_active(ctx.tables, ctx.scope, ctx.rng)


def contractors_idle(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    return dashboard.contractors_idle(ctx.tables, ctx.scope, ctx.rng)


def map_areas(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    return dashboard.map_areas(ctx.tables, ctx.scope, ctx.rng)


def map_polygons(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    return dashboard.map_polygons(ctx.tables, ctx.scope, ctx.rng)


def map_cameras(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    return dashboard.map_cameras(ctx.tables, ctx.scope, ctx.rng)


# --- trips ---------------------------------------------------------------------------------------

def trip_series(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    p = ctx.params
    return rollups.trip_series(rollups.trip_totals(ctx.tables, ctx.rng, ctx.scope, p.contractor_id, p.driver_id),
                               ctx.tables["organizations"], ctx.scope, ctx.rng, p.series_grain,
                               p.contractor_id, p.driver_id)


def trip_volume_series(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    p = ctx.params
    return rollups.trip_series(rollups.trip_totals(ctx.tables, ctx.rng, ctx.scope, p.contractor_id, p.driver_id),
                               ctx.tables["organizations"], ctx.scope, ctx.rng, p.series_grain,
                               p.contractor_id, p.driver_id, with_volume=True)


def top_drivers(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    return trips.top_drivers(ctx.tables, ctx.scope, ctx.rng)


def top_contractors(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    return trips.top_contractors(ctx.tables, ctx.scope, ctx.rng)


def trip_duration_stats(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    return trips.trip_duration_stats(ctx.tables, ctx.scope, ctx.rng)


def trip_volume_stats(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    return trips.trip_volume_stats(ctx.tables, ctx.scope, ctx.rng)


def _trip_ids(ctx: JobContext):
    if ctx.params.trip_id is None:
        return None
    return ctx.spark.createDataFrame([(ctx.params.trip_id,)], "id bigint")


def trip_details(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    return trips.trip_details(ctx.tables, ctx.scope, _trip_ids(ctx))


def trip_events(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    return trips.trip_events(ctx.tables)


def trip_card(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    return trips.trip_card(ctx.tables, ctx.scope, _trip_ids(ctx))


# --- violations ----------------------------------------------------------------------------------

def violation_series(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    return rollups.violation_series(rollups.daily_totals(ctx.tables, ctx.rng, ctx.scope, only_violations=True),
                                    ctx.tables["organizations"], ctx.scope, ctx.rng, ctx.params.series_grain)


def violation_breakdown(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    return rollups.violation_breakdown(rollups.daily_totals(ctx.tables, ctx.rng, ctx.scope, only_violations=True),
                                       ctx.tables["organizations"], ctx.scope, ctx.rng)


def violation_leaders_by_contractor(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    return violations.violation_leaders(ctx.tables, ctx.scope, ctx.rng, "contractor")


def violation_leaders_by_driver(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    return violations.violation_leaders(ctx.tables, ctx.scope, ctx.rng, "driver")


def violation_leaders_by_camera(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    return violations.violation_leaders(ctx.tables, ctx.scope, ctx.rng, "camera")


# --- performance and registers ---------------------------------------------------------------------

def contractor_performance(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    return performance.contractor_performance(ctx.tables, ctx.scope, ctx.rng)


def driver_performance(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    return performance.driver_performance(ctx.tables, ctx.scope, ctx.rng)


def vehicle_performance(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    return performance.vehicle_performance(ctx.tables, ctx.scope, ctx.rng)


def driver_kpis(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    p = ctx.params
    return performance.driver_kpis(ctx.tables, ctx.scope, ctx.rng, p.contractor_id, p.driver_id)


def vehicle_kpis(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    return performance.vehicle_kpis(ctx.tables, ctx.scope, ctx.rng, ctx.params.contractor_id)


def area_kpis(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    return performance.area_kpis(rollups.live_rollup(ctx.tables, "area_daily", ctx.rng), ctx.tables,
                                 ctx.scope, ctx.rng)


# --- contracts -----------------------------------------------------------------------------------

def contract_progress(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    return contracts.contract_progress(ctx.tables, ctx.scope, _as_of(ctx))


def contract_watchlists(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    return contracts.contract_watchlists(ctx.tables, ctx.scope, _as_of(ctx))


def contract_volume_reconciliation(spark, tables_dir, params=None):
    return contracts.contract_volume_reconciliation(context(spark, tables_dir, params).tables)


def contract_volume_burnup(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    return contracts.contract_volume_burnup(rollups.contract_daily(ctx.tables), ctx.tables)


def contract_burnup_by_agency(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    return contracts.contract_burnup_by_agency(rollups.contract_daily(ctx.tables), ctx.tables)


def haulage_statement(spark, tables_dir, params=None):
    return statements.haulage_statement(context(spark, tables_dir, params).tables)


def trips_quarantine(spark, tables_dir, params=None):
    """Store clean trips and quarantined ones as two tables; the quarantined ones with their reasons."""
    ctx = context(spark, tables_dir, params)
    store = RollupStore(spark, store_root(spark, tables_dir, "checked"))
    store_checked_trips(store, statements.trip_faults(ctx.tables))
    return quarantined_trips(store).select(F.col("id").alias("trip_id"), "reasons")


def ticket_progress(spark, tables_dir, params=None):
    return contracts.ticket_progress(context(spark, tables_dir, params).tables)


# --- telemetry -----------------------------------------------------------------------------------

def camera_load(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    return telemetry.camera_load(ctx.tables, ctx.scope, ctx.rng)


def polygon_load(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    return telemetry.polygon_load(ctx.tables, ctx.rng)


def technical_summary(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    return telemetry.technical_summary(ctx.tables, ctx.scope, ctx.rng)


def camera_daily_health(spark, tables_dir, params=None):
    return telemetry.camera_daily_health(context(spark, tables_dir, params).tables)


def polygon_daily_capacity(spark, tables_dir, params=None):
    return telemetry.polygon_daily_capacity(context(spark, tables_dir, params).tables)


def camera_outage_gaps(spark, tables_dir, params=None):
    return telemetry.camera_outage_gaps(context(spark, tables_dir, params).tables)


def site_occupancy_peaks(spark, tables_dir, params=None):
    return occupancy.site_occupancy_peaks(context(spark, tables_dir, params).tables)


def volume_sensor_drift(spark, tables_dir, params=None):
    return statements.volume_sensor_drift(context(spark, tables_dir, params).tables)


def photo_cleanup_list(spark, tables_dir, params=None):
    """Photos that may be deleted; by default as of the latest event received."""
    ctx = context(spark, tables_dir, params)
    as_of = ctx.params.as_of or gate_events.latest_received(ctx.tables)
    return gate_events.photo_cleanup_list(ctx.tables, as_of)


# --- several scopes at once ----------------------------------------------------------------------

def contractor_performance_all_kgus(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    return multi_scope.contractor_performance_all_kgus(ctx.tables, ctx.rng)


def dashboard_stats_all_orgs(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    return multi_scope.dashboard_stats_all_orgs(ctx.tables, ctx.rng)


def area_service_gaps(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    return multi_scope.area_service_gaps(ctx.tables, ctx.scope, ctx.rng)


# --- profiles ------------------------------------------------------------------------------------

def trip_series_by_contractor(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    return rollups.trip_series_by_contractor(rollups.daily_totals(ctx.tables, ctx.rng, Scope.city(), "contractor_id"),
                                             ctx.rng, ctx.params.series_grain)


def violation_breakdown_by_contractor(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    return violations.violation_breakdown_by_contractor(ctx.tables, ctx.rng)


def trip_duration_p95_by_contractor(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    return trips.trip_duration_p95_by_contractor(ctx.tables, ctx.rng)


def trip_duration_p95_approx(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    return trips.trip_duration_p95_approx(ctx.tables, ctx.rng)


def daily_contractor_kpis(spark, tables_dir, params=None):
    return profiles.daily_contractor_kpis(context(spark, tables_dir, params).tables)


def hourly_load_profile(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    return profiles.hourly_load_profile(ctx.tables, ctx.rng)


def late_arrival_profile(spark, tables_dir, params=None):
    return profiles.late_arrival_profile(context(spark, tables_dir, params).tables)


def distinct_plates_approx(spark, tables_dir, params=None):
    return profiles.distinct_plates_approx(context(spark, tables_dir, params).tables)


def area_distinct_drivers_approx(spark, tables_dir, params=None):
    ctx = context(spark, tables_dir, params)
    return profiles.area_distinct_drivers_approx(ctx.tables, ctx.rng)


def vehicle_shift_sessions(spark, tables_dir, params=None):
    return sessions.vehicle_shift_sessions(context(spark, tables_dir, params).tables)


# --- data quality --------------------------------------------------------------------------------

def reference_integrity(spark, tables_dir, params=None):
    return integrity.reference_integrity(context(spark, tables_dir, params).tables)


def trip_event_integrity(spark, tables_dir, params=None):
    return integrity.trip_event_integrity(context(spark, tables_dir, params).tables)


def plate_mismatch_check(spark, tables_dir, params=None):
    return integrity.plate_mismatch_check(context(spark, tables_dir, params).tables)


def trip_site_mismatch(spark, tables_dir, params=None):
    return integrity.trip_site_mismatch(context(spark, tables_dir, params).tables)


def camera_direction_balance(spark, tables_dir, params=None):
    return integrity.camera_direction_balance(context(spark, tables_dir, params).tables)


def vehicle_plate_register_match(spark, tables_dir, params=None):
    return integrity.vehicle_plate_register_match(context(spark, tables_dir, params).tables)


def vehicle_overlapping_trips(spark, tables_dir, params=None):
    return occupancy.vehicle_overlapping_trips(context(spark, tables_dir, params).tables)


def measured_load_trucks(spark, tables_dir, params=None):
    return gate_events.measured_load_trucks(context(spark, tables_dir, params).tables)


def unrecorded_hauls(spark, tables_dir, params=None):
    return gate_events.unrecorded_hauls(context(spark, tables_dir, params).tables)


def hauls_from_sensors(spark, tables_dir, params=None):
    return gate_events.hauls_from_sensors(context(spark, tables_dir, params).tables)


# --- stored rollups --------------------------------------------------------------------------

def _store(ctx: JobContext, tables_dir: str) -> RollupStore:
    return RollupStore(ctx.spark, store_root(ctx.spark, tables_dir, "rollups"))


def rollup_materialize(spark, tables_dir, params=None):
    """Store the four rollups (unless already stored, or ``rebuild``); per rollup and day summary."""
    ctx = context(spark, tables_dir, params)
    return _store(ctx, tables_dir).materialize(ctx.tables, rebuild=ctx.params.rebuild)


def rollup_refresh_days(spark, tables_dir, params=None):
    """Recompute given days (default: the last seven days) of the stored rollups."""
    ctx = context(spark, tables_dir, params)
    store = _store(ctx, tables_dir)
    store.materialize(ctx.tables)
    return store.refresh_days(ctx.tables, list(ctx.params.refresh_days(ctx.tables)))


def rollup_incremental_update(spark, tables_dir, params=None):
    """Apply trips changed since the committed watermark to the stored rollups."""
    ctx = context(spark, tables_dir, params)
    return _store(ctx, tables_dir).incremental_update(ctx.tables)


def org_daily_scorecard(spark, tables_dir, params=None):
    """Daily scorecards of the city and every organization, from the stored rollups, kept as a table."""
    ctx = context(spark, tables_dir, params)
    store = _store(ctx, tables_dir)
    store.bring_up_to_date(ctx.tables)
    live = store.live_days()
    rows = multi_scope.org_daily_scorecard(store.read("trip_daily", live=live), store.read("violation_daily", live=live),
                                           ctx.tables["organizations"])
    return _stored_table(spark, tables_dir, "org_daily_scorecard", rows)


def area_crews_by_period(spark, tables_dir, params=None):
    """Distinct crews per area and day, week and month, merged from the stored daily summaries."""
    ctx = context(spark, tables_dir, params)
    store = _store(ctx, tables_dir)
    store.bring_up_to_date(ctx.tables)
    return rollups.area_crews_by_period(store.read("area_crews"))


# --- reports ------------------------------------------------------------------------------------

def _report(name: str, spark, tables_dir, params):
    """Build a report, write it as one JSON document in a folder of this run, and return its rows.

    The scoped trip facts its sections share are built once and released once
    the document is written.
    """
    ctx = context(spark, tables_dir, params)
    ctx.tables.fact_memo = {}
    try:
        report = build_report(name, ctx.tables, ctx.params)
        return write_report(report, f"{store_root(spark, tables_dir, 'reports')}/{name}/{uuid.uuid4().hex}")
    finally:
        for fact in ctx.tables.fact_memo.values():
            fact.unpersist()
        ctx.tables.fact_memo = None


def report_export_json(spark, tables_dir, params=None):
    """Write the trip cards a caller may see as JSON objects, one per line; each object with its trip.

    The files are compressed, since every line repeats the names of all fields.
    """
    ctx = context(spark, tables_dir, params)
    path = f"{store_root(spark, tables_dir, 'reports')}/trip_cards/{uuid.uuid4().hex}"
    write_rows_json(trips.trip_card(ctx.tables, ctx.scope, _trip_ids(ctx)), path, "gzip")
    return read_rows_json(spark, path, "trip_id")


def dashboard_report(spark, tables_dir, params=None):
    return _report("dashboard_report", spark, tables_dir, params)


def trips_report(spark, tables_dir, params=None):
    return _report("trips_report", spark, tables_dir, params)


def trip_card_report(spark, tables_dir, params=None):
    return _report("trip_card_report", spark, tables_dir, params)


def violations_report(spark, tables_dir, params=None):
    return _report("violations_report", spark, tables_dir, params)


def performance_report(spark, tables_dir, params=None):
    return _report("performance_report", spark, tables_dir, params)


def contracts_report(spark, tables_dir, params=None):
    return _report("contracts_report", spark, tables_dir, params)


def areas_report(spark, tables_dir, params=None):
    return _report("areas_report", spark, tables_dir, params)


def drivers_report(spark, tables_dir, params=None):
    return _report("drivers_report", spark, tables_dir, params)


def vehicles_report(spark, tables_dir, params=None):
    return _report("vehicles_report", spark, tables_dir, params)


def technical_report(spark, tables_dir, params=None):
    return _report("technical_report", spark, tables_dir, params)
