"""Declared schemas of the inputs, so no read relies on inference."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, L, I, T = StringType(), DoubleType(), LongType(), IntegerType(), TimestampType()

DEVICES = _schema(
    ("serial", S), ("location_name", S), ("asset_type", S), ("manufacturer", S), ("model", S),
    ("asset_tag", S), ("shipping_date", S), ("status", S), ("room", S), ("purchase_order", S),
    ("funding_source", S), ("unit_cost", D), ("last_audit", T), ("notes", S), ("custodian_role", S),
)

# The export's first thirteen columns are the ones the inventory keeps.
DEVICE_COLUMNS = [f.name for f in DEVICES.fields][:13]

VENDOR_DATES = _schema(
    ("row_id", L), ("service_tag", S), ("system_ship_date", S), ("model_description", S),
    ("warranty_end", S), ("looked_up_at", T),
)

DEVICE_MOVES = _schema(
    ("event_id", L), ("serial", S), ("event_type", S), ("from_location", S), ("to_location", S),
    ("to_room", S), ("event_time", T), ("received_at", T), ("source_system", S), ("note", S),
)

GRADES = ["pk3", "pk4", "kg"] + [f"x{g:02d}" for g in range(1, 13)]

ENROLLMENT = _schema(
    ("lea_code", S), ("lea_name", S), ("school_code", S), ("school_name", S), ("enrolled", L),
    *[(g, L) for g in GRADES],
)

BUDGET = _schema(
    ("budget_year", I), ("school_code", S), ("school_name", S), ("at_risk_pct", D),
    ("level_text", S), ("ward", I), ("total_budget", D), ("projected_enrollment", L),
)

STAFF = _schema(
    ("record_id", L), ("department_name", S), ("position_title", S), ("pay_plan", S),
    ("grade", S), ("fte", D), ("hire_date", S), ("fiscal_year", I),
)

AUDIT_SCANS = _schema(
    ("scan_id", L), ("audit_date", DateType()), ("serial", S), ("location_name", S), ("asset_type", S),
)

STAFF_BUILDINGS = _schema(("record_id", L), ("building_code", S))

SCHEMAS = {
    "devices": DEVICES,
    "vendor_dates": VENDOR_DATES,
    "device_moves": DEVICE_MOVES,
    "enrollment": ENROLLMENT,
    "budget": BUDGET,
    "staff": STAFF,
    "audit_scans": AUDIT_SCANS,
    "staff_buildings": STAFF_BUILDINGS,
}
