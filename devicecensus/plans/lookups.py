"""Per-value lookups: what each rule chain or classifier makes of each raw value.

Each report is computed on the distinct values of one column (after an
aggregation that counts their lines), so the rule chains run once per value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicecensus.functions import school_keys as keys
from devicecensus.functions.text import trim_chars


def _counted(df: DataFrame, column: str, count_name: str, trim: bool = True) -> DataFrame:
    value = trim_chars(F.col(column)) if trim else F.col(column)
    return df.groupBy(value.alias(column)).agg(F.count(F.lit(1)).alias(count_name))


def inventory_school_keys(devices_raw: DataFrame) -> DataFrame:
    """Trimmed site name, its display school name, its key and its line count."""
    sites = _counted(devices_raw, "location_name", "device_lines")
    name = keys.inventory_display_name(F.col("location_name"))
    return sites.select("location_name", name.alias("school_name"),
                        keys.inventory_key(name).alias("school_key"), "device_lines")


def enrollment_school_keys(enrollment_raw: DataFrame) -> DataFrame:
    names = enrollment_raw.select(trim_chars(F.col("school_name")).alias("school_name")).distinct()
    return names.select("school_name", keys.enrollment_key(F.col("school_name")).alias("school_key"))


def budget_school_keys(budget_raw: DataFrame) -> DataFrame:
    names = budget_raw.select(trim_chars(F.col("school_name")).alias("school_name")).distinct()
    return names.select("school_name", keys.budget_key(F.col("school_name")).alias("school_key"))


def staff_school_keys(staff_raw: DataFrame) -> DataFrame:
    """Raw department name (untrimmed), its key and its staff rows."""
    depts = _counted(staff_raw, "department_name", "staff_rows", trim=False)
    return depts.select("department_name", keys.staff_key(F.col("department_name")).alias("school_key"),
                        "staff_rows")


def school_level_guess(devices_raw: DataFrame) -> DataFrame:
    sites = devices_raw.select(trim_chars(F.col("location_name")).alias("location_name")).distinct()
    return sites.select("location_name", keys.level_guess(F.col("location_name")).alias("level"))


def building_year_lookup(devices_raw: DataFrame) -> DataFrame:
    site_keys = inventory_school_keys(devices_raw).select("school_key").distinct()
    return site_keys.select("school_key", keys.building_year("school_key").alias("modernized_year"))


def room_classification(devices_raw: DataFrame) -> DataFrame:
    rooms = _counted(devices_raw, "room", "device_lines")
    return rooms.select("room", keys.classroom_flag(F.col("room")).alias("classroom"), "device_lines")


def asset_type_catalog(devices_raw: DataFrame) -> DataFrame:
    types = _counted(devices_raw, "asset_type", "device_lines")
    group = keys.asset_group(F.col("asset_type"))
    return types.select("asset_type", group.alias("asset_group"), keys.asset_class(group).alias("asset_class"),
                        "device_lines")
