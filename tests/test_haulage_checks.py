"""Interval logic and statements against brute force, on trips and reads made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import random

import pytest
from pyspark.sql import functions as F

from plowline import jobs
from plowline.operators import gate_events, multi_scope, occupancy, rollups, statements, trips
from plowline.plans.scope import Scope
from plowline.sources.checked_trips import clean_trips, quarantined_trips, store_checked_trips
from plowline.sources.export import read_rows_json, row_json, section_payload, write_rows_json
from plowline.sources.rollup_store import RollupStore
from plowline.sources.schemas import SCHEMAS
from plowline.sources.tables import Tables

START = dt.datetime(2026, 1, 10, tzinfo=dt.timezone.utc)
DAY = dt.timedelta(days=1)


def at(minutes: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def table(spark, name, records):
    fields = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in records], SCHEMAS[name])


def trip(number, entry, exit_, vehicle=1, site=1, **more):
    return dict(id=number, vehicle_id=vehicle, polygon_id=site, entry_at=at(entry), exit_at=None if exit_ is None else at(exit_),
                created_at=at(entry), updated_at=at(entry), status="OK") | more


@pytest.fixture(scope="module")
def some_trips():
    """Short trips, some over midnight, some of several days, some open or with exits before entries."""
    chance = random.Random(5)
    rows = []
    for number in range(160):
        entry = chance.randrange(0, 4 * 1440, 5)
        length = chance.choice([5, 20, 60, 300, 3000, 0, -10])
        rows.append(trip(number, entry, None if chance.random() < 0.05 else entry + length,
                         vehicle=chance.choice([1, 2, 3, None]), site=chance.choice([1, 2, None])))
    return rows


def closed(rows):
    return [r for r in rows if r["exit_at"] is not None and r["exit_at"] > r["entry_at"]]


def test_peaks_equal_a_count_at_every_instant(spark, some_trips):
    tables = Tables.from_frames(spark, trips=table(spark, "trips", some_trips))
    expected = {}
    for site in (1, 2):
        own = [r for r in closed(some_trips) if r["polygon_id"] == site]
        for day in range(10):
            begin, end = START + day * DAY, START + (day + 1) * DAY
            today = [r for r in own if r["entry_at"] < end and r["exit_at"] > begin]
            instants = sorted({max(r["entry_at"], begin) for r in today})
            if today:
                counts = [(sum(r["entry_at"] <= i < r["exit_at"] for r in today), i) for i in instants]
                most = max(n for n, _ in counts)
                expected[site, begin.date()] = (len(today), most, min(i for n, i in counts if n == most))
    rows = occupancy.site_occupancy_peaks(tables).withColumn("us", F.unix_micros("peak_at")).collect()
    found = {(r.polygon_id, r.day): (r.trips, r.peak_trucks, dt.datetime.fromtimestamp(r.us / 1e6, dt.timezone.utc)) for r in rows}
    assert found == expected and len(rows) == len(found)


def test_a_truck_that_leaves_as_another_enters_does_not_add_to_the_peak(spark):
    tables = Tables.from_frames(spark, trips=table(spark, "trips", [trip(1, 0, 10), trip(2, 10, 20), trip(3, 1430, 1440)]))
    [row] = occupancy.site_occupancy_peaks(tables).collect()
    assert (row.trips, row.peak_trucks) == (3, 1)


def test_overlapping_trips_equal_all_pairs_compared(spark, some_trips):
    tables = Tables.from_frames(spark, trips=table(spark, "trips", some_trips))
    expected = set()
    for a, b in itertools.combinations(closed(some_trips), 2):
        if a["vehicle_id"] == b["vehicle_id"] is not None and a["entry_at"] < b["exit_at"] and b["entry_at"] < a["exit_at"]:
            both = min(a["exit_at"], b["exit_at"]) - max(a["entry_at"], b["entry_at"])
            differ = None not in (a["polygon_id"], b["polygon_id"]) and a["polygon_id"] != b["polygon_id"]
            expected.add((a["id"], b["id"], both.total_seconds() / 60, differ))
    rows = occupancy.vehicle_overlapping_trips(tables).collect()
    assert len(rows) == len(expected) > 50
    assert {(r.trip_a, r.trip_b, r.overlap_minutes, r.different_sites) for r in rows} == expected


def gate_tables(spark, reads, loads=(), own_trips=()):
    event = lambda number, minutes, **more: dict(id=number, camera_id=1, detected_at=at(minutes), created_at=at(minutes)) | more
    return Tables.from_frames(
        spark, lpr_events=table(spark, "lpr_events", [event(n, m, plate_number=p) for n, m, p in reads]),
        volume_events=table(spark, "volume_events", [event(n, m, volume_m3=v) for n, m, v in loads]),
        trips=table(spark, "trips", own_trips),
        vehicles=table(spark, "vehicles", [dict(id=1, plate_number="A1", contractor_id=7, model="m"),
                                           dict(id=2, plate_number="b 2", contractor_id=8, model="m")]),
        cameras=table(spark, "cameras", [dict(id=1, polygon_id=5, direction="BOTH", installed_at=START)]))


def test_visits_without_a_trip(spark):
    reads = [(1, 0, "A1"), (2, 30, "a1"), (3, 91, "A1"), (4, 200, "A1"), (5, 205, "A1"), (6, 300, "B2"), (7, 310, "zz"),
             (8, 1430, "B2"), (9, 1450, "B2"), (10, 400, "A1")]
    # One trip of truck 1 runs from minute 195 to 202; one names read 10; an open trip covers its entry only.
    own = [trip(1, 195, 202), trip(2, 900, None, entry_lpr_event_id=10), trip(3, 300, None, vehicle=2)]
    rows = gate_events.unrecorded_hauls(gate_tables(spark, reads, own_trips=own)).collect()
    minutes = lambda stamp: (stamp.replace(tzinfo=dt.timezone.utc) - START).total_seconds() / 60
    found = {(r.vehicle_id, r.polygon_id, minutes(r.first_seen), minutes(r.last_seen), r.reads, r.contractor_id) for r in rows}
    assert found == {(1, 5, 0, 30, 2, 7), (1, 5, 91, 91, 1, 7), (1, 5, 205, 205, 1, 7), (2, 5, 1430, 1450, 2, 8)}


def test_loads_meet_the_latest_read_before_them(spark):
    reads = [(1, 0, "A1"), (2, 0.5, None), (3, 239.9, "B2"), (4, 300, "B2"), (5, 300, "A1")]
    loads = [(1, 0.2, 5.0), (2, 0.5, None), (3, 240.1, 6.0), (4, 250, 7.0), (5, 301, 8.0), (6, 302, 1.0)]
    rows = gate_events.measured_load_trucks(gate_tables(spark, reads, loads)).collect()
    found = {r.volume_event_id: (r.event_id, r.vehicle_id, r.lag_seconds) for r in rows}
    assert found == {1: (1, 1, 12.0), 2: (2, None, 0.0), 3: (3, 2, pytest.approx(12.0)), 4: (None, None, None), 5: (5, 1, 60.0),
                     6: (None, None, None)}


def test_hauls_alternate_until_a_long_break(spark):
    reads = [(1, 0, "A1"), (2, 100, "A1"), (3, 200, "A1"), (4, 500, "A1"), (5, 680, "A1"), (6, 10, "B2"), (7, 1500, "A1")]
    tables = gate_tables(spark, reads, [(1, 0.1, None), (2, 0.2, 4.0), (3, 100.1, 1.5)])
    rows = gate_events.hauls_from_sensors(tables).collect()
    assert {(r.entry_event_id, r.exit_event_id, r.entry_volume_m3, r.exit_volume_m3) for r in rows} == {
        (1, 2, None, 1.5), (3, None, None, None), (4, 5, None, None), (6, None, None, None), (7, None, None, None)}


def test_both_halves_of_checked_trips_appear_together(spark, sf001, scratch_dir):
    tables = Tables(spark, sf001)
    store = RollupStore(spark, f"{scratch_dir}/checked")
    with pytest.raises(LookupError):
        clean_trips(store)
    store_checked_trips(store, statements.trip_faults(tables))
    clean, held = clean_trips(store), quarantined_trips(store)
    assert clean.columns == SCHEMAS["trips"].fieldNames() and held.columns == [*clean.columns, "reasons"]
    together = clean.select("id").unionByName(held.select("id"))
    assert together.exceptAll(tables["trips"].select("id")).isEmpty() and together.count() == tables["trips"].count()

    class Stopped(Exception):
        pass

    def stop(*_, **__):
        raise Stopped

    stopped = RollupStore(spark, store.root)
    stopped.commit = stop
    with pytest.raises(Stopped):
        store_checked_trips(stopped, statements.trip_faults(Tables(spark, None)))
    assert clean_trips(store).count() == clean.count() > 0


def test_city_scorecard_counts_every_trip_once_from_stored_rollups(spark, sf001):
    rows = jobs.org_daily_scorecard(spark, sf001)
    assert rows.where("scope_type = 'CITY'").agg(F.sum("trips")).first()[0] == Tables(spark, sf001)["trips"].count()
    tables = Tables(spark, sf001)
    store = RollupStore(spark, jobs.store_root(spark, sf001, "rollups"))
    plan = multi_scope.org_daily_scorecard(store.read("trip_daily"), store.read("violation_daily"), tables["organizations"])
    files = plan.inputFiles()
    assert files and not any("trips.parquet" in name for name in files)


def test_scorecard_of_an_agency_counts_a_shared_row_once(spark):
    """Agency 1 issued the ticket and oversees its contractor 2; landfill operator 3 is a caller as well."""
    orgs = table(spark, "organizations", [
        dict(id=1, type="KGU", is_active=True, created_at=START), dict(id=3, type="LANDFILL", is_active=False, created_at=START),
        dict(id=2, type="CONTRACTOR", parent_org_id=1, is_active=True, created_at=START)])
    tickets = table(spark, "tickets", [dict(id=1, contractor_id=2, created_by_org_id=1, status="PLANNED", created_at=START),
                                       dict(id=2, contractor_id=3, created_by_org_id=9, status="PLANNED", created_at=START)])
    own = [trip(1, 0, 5, ticket_id=1, status="B"), trip(2, 0, 5, ticket_id=2, status="A"), trip(3, 9, 10, ticket_id=1, status="A"),
           trip(4, 9, 10)]
    tables = Tables.from_frames(spark, organizations=orgs, tickets=tickets, trips=table(spark, "trips", own))
    rows = multi_scope.org_daily_scorecard(rollups.trip_daily(tables), rollups.violation_daily(tables), orgs).collect()
    assert {(r.scope_type, r.org_id, r.trips, r.main_violation) for r in rows} == {
        ("CITY", None, 4, "A"), ("KGU", 1, 2, "A"), ("CONTRACTOR", 2, 2, "A"), ("CONTRACTOR", 3, 1, "A")}


def test_trip_that_moves_to_another_day_is_counted_once(spark, scratch_dir):
    """The entry of trip 1 is corrected from the first day to the second after both were rolled up."""
    before = [trip(1, 0, 5), trip(2, 10, 15), trip(3, 1500, 1510)]
    after = [trip(1, 1445, 1450) | dict(created_at=at(0), updated_at=at(3000)), *before[1:]]
    store = RollupStore(spark, f"{scratch_dir}/moved")
    store.bring_up_to_date(Tables.from_frames(spark, trips=table(spark, "trips", before)))
    store.bring_up_to_date(Tables.from_frames(spark, trips=table(spark, "trips", after)))
    days = store.read("trip_daily").groupBy("bucket").agg(F.sum("total_trips").alias("n")).orderBy("bucket").collect()
    assert [r.n for r in days] == [1, 2]


def test_crews_of_a_week_are_distinct_over_its_days(spark, sf001):
    tables = Tables(spark, sf001)
    found = jobs.area_crews_by_period(spark, sf001)
    fact = tables["trips"].join(tables["tickets"].select(F.col("id").alias("ticket_id"), "cleaning_area_id"), "ticket_id")
    exact = fact.select("*", F.explode(F.array(*map(F.lit, ("day", "week", "month")))).alias("grain")).groupBy(
        "grain", F.expr("date_trunc(grain, entry_at)").alias("bucket"), F.col("cleaning_area_id").alias("area")
    ).agg(F.count("*").alias("n"), F.count_distinct("driver_id").alias("drivers"), F.count_distinct("vehicle_id").alias("vehicles"))
    both = found.join(exact, (found.grain == exact.grain) & (found.bucket == exact.bucket)
                      & found.cleaning_area_id.eqNullSafe(exact.area), "full")
    near = " AND ".join(f"abs(approx_{crew} - {crew}) <= 0.05 * {crew}" for crew in ("drivers", "vehicles"))
    assert both.where(f"NOT coalesce(trips = n AND {near}, false)").isEmpty() and both.count() == found.count()


def test_exported_cards_read_back_exactly(spark, odd_dir, scratch_dir):
    cards = trips.trip_card(Tables(spark, odd_dir), Scope.city())
    write_rows_json(cards, f"{scratch_dir}/cards")
    rows = read_rows_json(spark, f"{scratch_dir}/cards", "trip_id")
    parsed = rows.select(F.from_json("json", cards.schema).alias("card")).select("card.*")
    assert parsed.exceptAll(cards).isEmpty() and cards.exceptAll(parsed).isEmpty() and not rows.isEmpty()


def test_only_times_and_volumes_are_written_as_null(spark):
    rows = spark.createDataFrame([(1, None, None, None)], "trip_id long, exit_at timestamp, status string, detected_volume_exit double")
    assert json.loads(rows.select(row_json(rows)).first()[0]) == {"trip_id": 1, "exit_at": None, "detected_volume_exit": None}
    empty = rows.select("exit_at")
    assert section_payload("card", empty).first().payload == '[{"exit_at":null}]'


def test_grand_total_of_the_statement(spark, some_trips):
    tables = Tables.from_frames(spark, trips=table(spark, "trips", some_trips))
    rows = statements.haulage_statement(tables).collect()
    [total] = [r for r in rows if r.agency_total and r.contractor_total and r.month_total]
    assert (total.trips, total.vehicles, total.volume_m3) == (len(some_trips), 3, 0.0)
    assert statements.haulage_statement(Tables(spark, None)).isEmpty()


def test_drift_does_not_depend_on_the_unit_of_volume(spark):
    """Camera 2 measures half of what camera 1 does."""
    own = [trip(n, n * 10, None, camera_id=1 + (n % 3 == 0), detected_volume_entry=8.0 / (1 + (n % 3 == 0))) for n in range(30)]
    for scale in (1.0, 64.0):
        scaled = [row | dict(detected_volume_entry=row["detected_volume_entry"] * scale) for row in own]
        rows = statements.volume_sensor_drift(Tables.from_frames(spark, trips=table(spark, "trips", scaled))).collect()
        assert {(r.camera_id, r.trips, r.median_ratio) for r in rows} == {(1, 20, 1.0), (2, 10, 0.5)}


def test_photos_are_looked_up_without_a_set_of_all_named_events(spark, capsys):
    """Trips that name the same event keep its photo, and no other count changes."""
    reads = [dict(id=n, camera_id=1, photo_url=url, detected_at=START, created_at=START)
             for n, url in ((1, "kept"), (2, "kept"), (3, "old"), (4, "old"), (4, "old"))]
    trips_ = [trip(n, 0, 5, entry_lpr_event_id=1, exit_lpr_event_id=1) for n in range(3)]
    tables = Tables.from_frames(spark, trips=table(spark, "trips", trips_), lpr_events=table(spark, "lpr_events", reads))
    photos = gate_events.photo_cleanup_list(tables, START + 40 * DAY)
    assert [tuple(r) for r in photos.collect()] == [("old", 2, START.replace(tzinfo=None))]
    photos.explain()
    assert "keys=[ref_kind" not in capsys.readouterr().out
