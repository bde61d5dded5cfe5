"""Rendering the reference SQL that states what each report returns.

Next to most reports sits a DuckDB SQL text written independently of the
Spark code; tests run it over the same tables and compare results.  The texts
use a few placeholders for parameters and shared metric definitions:

``{FROM}``, ``{TO}``, ``{AS_OF}``, ``{HOURS}``
    range bounds, the status instant and the range length in hours;
``{SCOPE}``, ``{TICKET_SCOPE}``, ``{CONTRACT_SCOPE}``
    the caller's scope as predicates on unqualified ownership columns;
``{SCOPE_TYPE}``, ``{SCOPE_ORG}``
    the scope's type name and organization id (NULL when it has none);
``{GRAIN}``
    'day', 'week' or 'month';
``{ENTITY}``, ``{CONTRACTOR_FILTER}``
    `` AND contractor_id = ...`` / `` AND driver_id = ...`` for given entity filters
    (the second honours only the contractor);
``{ENTITY_OR_BUSIEST}``
    the same, or the contractor with most tickets if neither filter is given;
``{TL}``, ``{TI}``, ``{TL_ALL}``
    scoped trips in range left- or inner-joined to their tickets, and all
    trips in range left-joined (unscoped);
``{VOL_SUM}``, ``{VOL_AVG}``, ``{VIOL}``, ``{DUR_US}``
    the shared measures over ``detected_volume_entry``, ``status`` and the
    entry/exit times, with the same fixed-point accumulation as the library.
"""

from __future__ import annotations

import datetime as dt

from plowline.functions.time import TimeRange, as_utc, normalize_grain
from plowline.plans.scope import Scope

TRIPS_WITH_TICKETS = (
    "(SELECT tr.*, tk.contractor_id, tk.created_by_org_id, tk.cleaning_area_id, tk.contract_id, "
    "tk.name AS ticket_name FROM trips tr {JOIN} JOIN tickets tk ON tr.ticket_id = tk.id "
    "WHERE tr.entry_at BETWEEN {FROM} AND {TO} AND ({SCOPE}))"
)

MEASURES = {
    "{VOL_SUM}": "(CAST(coalesce(sum(CAST(round(detected_volume_entry * 1000000.0) AS BIGINT)), 0) "
                 "AS DOUBLE) / 1000000.0)",
    "{VOL_AVG}": "coalesce(CAST(sum(CAST(round(detected_volume_entry * 1000000.0) AS BIGINT)) AS DOUBLE)"
                 " / 1000000.0 / count(detected_volume_entry), 0.0)",
    "{VIOL}": "(status IS NOT NULL AND status <> 'OK')",
    "{DUR_US}": "(epoch_us(coalesce(exit_at, entry_at)) - epoch_us(entry_at))",
}

NEWEST_ENTRY = "(SELECT max(entry_at) FROM trips)"
FIRST_DAY = "(SELECT to_timestamp(epoch_us(min(entry_at)) // 86400000000 * 86400) FROM trips)"
BUSIEST_CONTRACTOR = (
    "(SELECT contractor_id FROM tickets WHERE contractor_id IS NOT NULL "
    "GROUP BY contractor_id ORDER BY count(*) DESC, contractor_id LIMIT 1)"
)


def ts_literal(value: dt.datetime) -> str:
    return f"TIMESTAMPTZ '{as_utc(value).strftime('%Y-%m-%d %H:%M:%S.%f')}+00'"


def scope_sql(scope: Scope) -> dict[str, str]:
    """Scope predicates for trips (and rollups), tickets and contracts."""
    if scope.type == "CITY":
        return {"{SCOPE}": "TRUE", "{TICKET_SCOPE}": "TRUE", "{CONTRACT_SCOPE}": "TRUE"}
    if scope.type == "TECHNICAL":
        return {"{SCOPE}": "FALSE", "{TICKET_SCOPE}": "FALSE", "{CONTRACT_SCOPE}": "FALSE"}
    org = int(scope.org_id)
    if scope.type == "CONTRACTOR":
        own = f"contractor_id = {org}"
        return {"{SCOPE}": own, "{TICKET_SCOPE}": own, "{CONTRACT_SCOPE}": own}
    children = (f"SELECT o.id FROM organizations o WHERE o.parent_org_id = {org} "
                f"AND o.type = 'CONTRACTOR' AND o.is_active")
    return {
        "{SCOPE}": f"(created_by_org_id = {org} OR contractor_id IN ({children}))",
        "{TICKET_SCOPE}": f"created_by_org_id = {org}",
        "{CONTRACT_SCOPE}": f"created_by_org = {org}",
    }


def render(sql: str, scope: Scope | None = None, rng: TimeRange | None = None,
           as_of: dt.datetime | None = None, grain: str = "day", contractor_id=None,
           driver_id=None) -> str:
    """Fill the placeholders; a missing range goes from the first day with a trip to the newest trip."""
    scope = scope or Scope.city()
    if rng is None:
        to_sql = NEWEST_ENTRY
        from_sql = FIRST_DAY
        hours = f"(CAST(epoch_us({NEWEST_ENTRY}) - epoch_us({FIRST_DAY}) AS DOUBLE) / 3600000000.0)"
    else:
        to_sql, from_sql = ts_literal(rng.end), ts_literal(rng.start)
        hours = f"CAST({float(rng.hours)!r} AS DOUBLE)"
    as_of_sql = ts_literal(as_of) if as_of is not None else (to_sql if rng is not None else NEWEST_ENTRY)
    entity = ""
    if contractor_id is not None:
        entity += f" AND contractor_id = {int(contractor_id)}"
    if driver_id is not None:
        entity += f" AND driver_id = {int(driver_id)}"
    out = sql.replace("{ENTITY_OR_BUSIEST}", entity or f" AND contractor_id = {BUSIEST_CONTRACTOR}")
    out = out.replace("{ENTITY}", entity)
    out = out.replace("{CONTRACTOR_FILTER}", "" if contractor_id is None
                      else f" AND contractor_id = {int(contractor_id)}")
    out = out.replace("{TL_ALL}", TRIPS_WITH_TICKETS.replace("{JOIN}", "LEFT").replace("{SCOPE}", "TRUE"))
    out = out.replace("{TL}", TRIPS_WITH_TICKETS.replace("{JOIN}", "LEFT"))
    out = out.replace("{TI}", TRIPS_WITH_TICKETS.replace("{JOIN}", "INNER"))
    for key, text in MEASURES.items():
        out = out.replace(key, text)
    for key, text in scope_sql(scope).items():
        out = out.replace(key, text)
    out = out.replace("{SCOPE_TYPE}", scope.type)
    out = out.replace("{SCOPE_ORG}", "NULL" if scope.org_id is None else str(int(scope.org_id)))
    return (out.replace("{FROM}", from_sql).replace("{TO}", to_sql).replace("{AS_OF}", as_of_sql)
            .replace("{HOURS}", hours).replace("{GRAIN}", normalize_grain(grain)))
