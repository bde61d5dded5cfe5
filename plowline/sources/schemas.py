"""Declared schemas of the twelve domain tables.

Every table is read through one of these schemas, so operators never depend on
what a particular file happens to contain.  Ids are 64-bit integers and all
times are UTC instants.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_D = T.DoubleType()
_B = T.BooleanType()
_TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "organizations": _schema(
        ("id", _L), ("name", _S), ("type", _S), ("parent_org_id", _L),
        ("is_active", _B), ("created_at", _TS),
    ),
    "drivers": _schema(
        ("id", _L), ("full_name", _S), ("contractor_id", _L), ("hired_at", _TS),
        ("is_active", _B),
    ),
    "vehicles": _schema(
        ("id", _L), ("plate_number", _S), ("body_volume_m3", _D), ("contractor_id", _L),
        ("model", _S),
    ),
    "polygons": _schema(
        ("id", _L), ("name", _S), ("address", _S), ("daily_capacity_m3", _D),
    ),
    "cameras": _schema(
        ("id", _L), ("name", _S), ("polygon_id", _L), ("direction", _S),
        ("installed_at", _TS),
    ),
    "cleaning_areas": _schema(
        ("id", _L), ("name", _S), ("description", _S), ("geometry", _S),
    ),
    "contracts": _schema(
        ("id", _L), ("name", _S), ("contractor_id", _L), ("created_by_org", _L),
        ("budget_total", _D), ("minimal_volume_m3", _D), ("start_at", _TS),
        ("end_at", _TS), ("is_active", _B),
    ),
    "contract_usage": _schema(
        ("contract_id", _L), ("total_cost", _D), ("total_volume_m3", _D),
        ("updated_at", _TS),
    ),
    "tickets": _schema(
        ("id", _L), ("name", _S), ("status", _S), ("contractor_id", _L),
        ("created_by_org_id", _L), ("cleaning_area_id", _L), ("contract_id", _L),
        ("created_at", _TS),
    ),
    "trips": _schema(
        ("id", _L), ("ticket_id", _L), ("driver_id", _L), ("vehicle_id", _L),
        ("camera_id", _L), ("polygon_id", _L), ("status", _S), ("entry_at", _TS),
        ("exit_at", _TS), ("detected_volume_entry", _D), ("detected_volume_exit", _D),
        ("entry_lpr_event_id", _L), ("exit_lpr_event_id", _L),
        ("entry_volume_event_id", _L), ("exit_volume_event_id", _L),
        ("created_at", _TS), ("updated_at", _TS),
    ),
    "lpr_events": _schema(
        ("id", _L), ("camera_id", _L), ("plate_number", _S), ("confidence", _D),
        ("detected_at", _TS), ("photo_url", _S), ("created_at", _TS),
    ),
    "volume_events": _schema(
        ("id", _L), ("camera_id", _L), ("volume_m3", _D), ("detected_at", _TS),
        ("photo_url", _S), ("created_at", _TS),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Stored types that can be read losslessly as a declared type.
_WIDENS_TO: dict[type, tuple[type, ...]] = {
    T.LongType: (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.DoubleType: (T.DoubleType, T.FloatType, T.LongType, T.IntegerType, T.ShortType,
                   T.ByteType, T.DecimalType),
    T.StringType: (T.StringType, T.VarcharType, T.CharType),
    T.BooleanType: (T.BooleanType,),
    T.TimestampType: (T.TimestampType, T.TimestampNTZType, T.DateType),
}


def readable_as(stored: T.DataType, declared: T.DataType) -> bool:
    """True when a column stored as ``stored`` can be read as ``declared``."""
    return isinstance(stored, _WIDENS_TO[type(declared)])
