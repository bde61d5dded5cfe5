"""Hierarchy closure and vehicle shifts against brute-force answers on small made-up rows."""

from __future__ import annotations

import datetime as dt

from plowline.operators.hierarchy import org_hierarchy_closure
from plowline.operators.sessions import vehicle_shift_sessions
from plowline.sources.schemas import SCHEMAS
from plowline.sources.tables import Tables


def closure_by_walking(parents: dict[int, int | None]) -> dict[tuple[int, int], int]:
    pairs = {}
    for start in parents:
        node, depth, seen = parents[start], 1, set()
        while node is not None and (node, start) not in seen:
            seen.add((node, start))
            pairs.setdefault((node, start), depth)
            node, depth = parents.get(node), depth + 1
    return pairs


def test_closure_follows_any_depth_stops_on_cycles_and_keeps_dangling_parents(spark):
    # Made-up organizations: a chain 1<-2<-3<-4, a cycle 5<->6, a self-parent 7, a parent 99 that is no row.
    parents = {1: None, 2: 1, 3: 2, 4: 3, 5: 6, 6: 5, 7: 7, 8: 99}
    rows = [(k, f"org {k}", "KGU", v, True, None) for k, v in parents.items()]
    orgs = spark.createDataFrame(rows, SCHEMAS["organizations"])
    got = {(r["ancestor_id"], r["descendant_id"]): r["depth"]
           for r in org_hierarchy_closure(orgs).collect()}
    assert got == closure_by_walking(parents)
    assert got[(1, 4)] == 3 and got[(5, 5)] == 2 and got[(7, 7)] == 1 and got[(99, 8)] == 1


def shifts_by_scanning(trips, gap_minutes):
    out = {}
    for vehicle in {t[1] for t in trips}:
        mine = sorted((t for t in trips if t[1] == vehicle), key=lambda t: (t[2], t[0]))
        current, latest_end = None, None
        for trip_id, _, entry, exit_, vol in mine:
            end = max(entry, exit_ or entry)
            if latest_end is None or entry > latest_end + dt.timedelta(minutes=gap_minutes):
                current = [entry, end, 0, 0.0]
                out[(vehicle, entry)] = current
                latest_end = end
            current[1] = max(current[1], end)
            current[2] += 1
            current[3] += vol or 0.0
            latest_end = max(latest_end, end)
    return {k: (v[1], v[2], round(v[3], 6)) for k, v in out.items()}


def test_shifts_split_on_long_breaks_across_midnight(spark):
    t0 = dt.datetime(2026, 1, 10, 21, 0, tzinfo=dt.timezone.utc)
    m = dt.timedelta(minutes=1)
    # Made-up trips: a shift crossing midnight, a long trip that bridges a gap, an open trip, ties.
    trips = [
        (1, 7, t0, t0 + 30 * m, 10.0),
        (2, 7, t0 + 100 * m, t0 + 130 * m, 5.0),
        (3, 7, t0 + 200 * m, t0 + 600 * m, None),
        (4, 7, t0 + 500 * m, None, 2.5),
        (5, 7, t0 + 800 * m, t0 + 810 * m, 1.0),
        (6, 7, t0 + 931 * m, t0 + 940 * m, 1.0),
        (7, 8, t0, None, 3.0),
        (8, 8, t0, t0 + 5 * m, 4.0),
        (9, 8, t0 + 3 * 1440 * m, t0 + 3 * 1440 * m + 5 * m, 4.0),
    ]
    rows = [dict(id=i, vehicle_id=v, entry_at=e, exit_at=x, detected_volume_entry=vol, created_at=e,
                 updated_at=e) for i, v, e, x, vol in trips]
    fields = SCHEMAS["trips"].fieldNames()
    df = spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS["trips"])
    got = {(r["vehicle_id"], r["shift_start"].replace(tzinfo=dt.timezone.utc)):
           (r["shift_end"].replace(tzinfo=dt.timezone.utc), r["trips"], round(r["volume_m3"], 6))
           for r in vehicle_shift_sessions(Tables.from_frames(spark, trips=df)).collect()}
    assert got == shifts_by_scanning(trips, 120)
