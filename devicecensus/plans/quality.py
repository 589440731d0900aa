"""Data-quality checks: where names fail to match, dates fail to parse, and
lines repeat.  Each exposes rows that the equity reports silently lose or
multiply, so that rules can be fixed at the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devicecensus.functions import school_keys as keys
from devicecensus.functions.conditions import count_where, ratio
from devicecensus.functions.dates import parse_mdy
from devicecensus.functions.text import clean_text, trim_chars
from devicecensus.operators.relational import aggregate_columns, checked_broadcast
from devicecensus.sources import schemas


def line_fingerprint(df: DataFrame, columns: list[str]) -> Column:
    """256-bit digest of a whole line, NULL and empty kept apart, times exact to the microsecond.

    Comparing digests instead of whole rows keeps wide free-text columns out
    of shuffles and distinct sets.
    """
    exact = [F.unix_micros(c).alias(c) if df.schema[c].dataType.typeName() == "timestamp" else F.col(c) for c in columns]
    row = F.to_json(F.struct(*exact), {"ignoreNullFields": "false"})
    return F.sha2(row, 256)


def school_key_crosswalk(inventory: DataFrame, enrollment: DataFrame, at_risk: DataFrame,
                         staff_keys: DataFrame) -> DataFrame:
    """Rows per school key in each source; 0 where a source lacks the key.

    One union and one grouped count, with no joins: the NULL key is a group
    of its own and the empty key a key like any other.
    """
    def tagged(df: DataFrame, source: str, weight: Column) -> DataFrame:
        return df.select("school_key", F.lit(source).alias("_src"), weight.alias("_n"))

    rows = (tagged(inventory, "device_lines", F.lit(1))
            .unionByName(tagged(enrollment, "enrollment_rows", F.lit(1)))
            .unionByName(tagged(at_risk, "budget_rows", F.lit(1)))
            .unionByName(tagged(staff_keys, "staff_rows", F.col("staff_rows"))))
    measures = [
        F.coalesce(F.sum(F.when(F.col("_src") == F.lit(s), F.col("_n"))), F.lit(0)).cast("bigint").alias(s)
        for s in ["device_lines", "enrollment_rows", "budget_rows", "staff_rows"]
    ]
    return rows.groupBy("school_key").agg(*measures)


def _without_key_in(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Rows of ``df`` whose school_key equals (null-safely) no key of ``keys_df``."""
    other = keys_df.select(F.col("school_key").alias("_k")).distinct()
    other, _ = checked_broadcast(other)
    return df.join(other, df["school_key"].eqNullSafe(other["_k"]), "left_anti")


def unmatched_inventory_sites(inventory: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Inventory names whose key meets no enrollment key, with their lines."""
    lost = _without_key_in(inventory, enrollment)
    return lost.groupBy("school_name", "school_key").agg(F.count(F.lit(1)).alias("device_lines"))


def staff_departments_unmatched(staff_keys: DataFrame, enrollment: DataFrame) -> DataFrame:
    return _without_key_in(staff_keys, enrollment).select("department_name", "school_key", "staff_rows")


def dimension_key_collisions(enrollment: DataFrame, at_risk: DataFrame) -> DataFrame:
    """Keys with several enrollment or budget rows, and the fan-out they cause."""
    rows = (enrollment.select("school_key", F.lit("e").alias("_src"))
            .unionByName(at_risk.select("school_key", F.lit("b").alias("_src"))))
    counted = rows.groupBy("school_key").agg(
        count_where(F.col("_src") == F.lit("e")).alias("enrollment_rows"),
        count_where(F.col("_src") == F.lit("b")).alias("budget_rows"),
    )
    counted = counted.filter((F.col("enrollment_rows") > 1) | (F.col("budget_rows") > 1))
    e, b = F.col("enrollment_rows"), F.col("budget_rows")
    return counted.withColumn("fanout", F.when((e > 0) & (b > 0), e * b).otherwise(e))


def date_parse_audit(devices_raw: DataFrame) -> DataFrame:
    """Every distinct trimmed ship-date text, what it parses to, and its lines."""
    texts = devices_raw.groupBy(trim_chars(F.col("shipping_date")).alias("shipping_date")).agg(
        F.count(F.lit(1)).alias("device_lines"))
    return texts.select("shipping_date", parse_mdy(F.col("shipping_date")).alias("parsed"), "device_lines")


def duplicate_serials(devices_raw: DataFrame) -> DataFrame:
    """Serials on two or more lines: lines, distinct sites, exact repeats.

    Two aggregations: first per (serial, whole-line digest), so repeated
    lines collapse map-side, then per serial.
    """
    serial = F.upper(trim_chars(F.col("serial")))
    site = F.upper(F.regexp_replace(trim_chars(F.col("location_name")), r"\s+", " "))
    lines = devices_raw.select(
        serial.alias("serial"), site.alias("_site"),
        line_fingerprint(devices_raw, [f.name for f in schemas.DEVICES.fields]).alias("_line"))
    lines = lines.filter(F.col("serial").isNotNull() & (F.col("serial") != F.lit("")))
    per_line = lines.groupBy("serial", "_line", "_site").agg(F.count(F.lit(1)).alias("_n"))
    per_serial = per_line.groupBy("serial").agg(
        F.sum("_n").alias("lines"),
        F.count_distinct("_site").alias("sites"),
        F.count(F.lit(1)).alias("_distinct_lines"),
    )
    out = per_serial.filter(F.col("lines") >= 2)
    return out.select("serial", F.col("lines").cast("bigint"), F.col("sites").cast("bigint"),
                      (F.col("lines") - F.col("_distinct_lines")).cast("bigint").alias("exact_repeats"))


def vendor_lookup_conflicts(vendor_dates: DataFrame) -> DataFrame:
    """Tags the lookup returned with two or more different ship dates."""
    grouped = vendor_dates.groupBy("service_tag").agg(
        F.count(F.lit(1)).alias("lookups"),
        F.count_distinct("system_ship_date").alias("distinct_dates"),
        F.min_by("system_ship_date", "row_id").alias("first_date"),
    )
    return grouped.filter(F.col("distinct_dates") >= 2).select(
        "service_tag", "lookups", F.col("distinct_dates").cast("bigint"), "first_date")


def backfill_outcome_by_school(backfilled_named: DataFrame) -> DataFrame:
    """Per school: lines dated by themselves, by the vendor, or not at all."""
    dated = F.col("ship_date").isNotNull()
    blank = F.col("shipping_date") == F.lit("")
    return backfilled_named.groupBy("school_name").agg(
        count_where(dated & ~blank).alias("own_date"),
        count_where(dated & blank).alias("vendor_date"),
        count_where(~dated).alias("no_date"),
    )


def enrollment_grade_check(enrollment: DataFrame) -> DataFrame:
    """Enrollment rows whose grades are missing or do not add up."""
    total = None
    nulls = None
    for g in schemas.GRADES:
        value = F.coalesce(F.col(g), F.lit(0))
        missing = F.col(g).isNull().cast("int")
        total = value if total is None else total + value
        nulls = missing if nulls is None else nulls + missing
    checked = enrollment.select("lea_code", "school_code", "school_name", "enrolled",
                                total.alias("grade_sum"), nulls.alias("null_grades"))
    return checked.filter((F.col("grade_sum") != F.col("enrolled")) | (F.col("null_grades") > 0))


def at_risk_trend(budget: DataFrame) -> DataFrame:
    """Each school's at-risk share against its nearest earlier budget year.

    Rows repeated for one (school_code, budget_year) are copies and count
    once.  The window is partitioned by school, so each partition holds one
    school's handful of years.
    """
    rows = budget.dropDuplicates(["school_code", "budget_year"])
    by_school = Window.partitionBy("school_code").orderBy("budget_year")
    prev = F.lag("at_risk_pct").over(by_school)
    return rows.select(
        "school_code", "budget_year", keys.budget_key(F.col("school_name")).alias("school_key"),
        "at_risk_pct", prev.alias("prev_pct"), (F.col("at_risk_pct") - prev).alias("change"))


def manufacturer_mix(inventory: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """Laptop and desktop counts per school and maker, with each maker's share."""
    groups = groups or ["LAPTOP", "DESKTOP"]
    maker = F.upper(trim_chars(F.col("manufacturer")))
    maker = F.when(maker.isNull() | (maker == F.lit("")), F.lit("UNKNOWN")).otherwise(maker)
    counted = inventory.filter(F.col("asset_group").isin(groups)).groupBy(
        "school_name", "asset_group", maker.alias("manufacturer")).agg(F.count(F.lit(1)).alias("devices"))
    per_group = Window.partitionBy("school_name", "asset_group")
    return counted.withColumn("share", F.col("devices") / F.sum("devices").over(per_group))


def device_age_histogram(inventory: DataFrame) -> DataFrame:
    """Devices per group and ship year, undated ones under a NULL year."""
    return inventory.groupBy("asset_group", F.year("ship_date").alias("ship_year")).agg(
        F.count(F.lit(1)).alias("devices"))


def completeness_by_school(devices: DataFrame) -> DataFrame:
    """Missing and blank values of every inventory column, per school.

    ``devices`` are cleaned lines (see ``read_devices``).  The site name becomes
    the school name, and every other column is measured in the same aggregation.
    """
    lines = devices.withColumn("school_name", keys.inventory_display_name(F.col("location_name"))).drop("location_name")
    counts = aggregate_columns(lines, ["school_name"], {
        "lines": lambda c: F.count(F.lit(1)),
        "missing": lambda c: count_where(c.isNull()),
        "blank": lambda c: count_where(c.cast("string") == F.lit("")),
    })
    return counts.withColumn("missing_share", F.col("missing") / F.col("lines"))


def unmatched_staff_share(staff: DataFrame, buildings: DataFrame, schools: DataFrame) -> DataFrame:
    """Staff of each school whose department name leads to no school, or to another one.

    ``buildings`` tells where each record really works, which checks the rule
    chain for department names.  ``schools`` is the prepared enrollment with names.
    """
    known = schools.select(F.col("school_key").alias("_known")).distinct()
    placed = staff.join(buildings, "record_id").select(
        F.col("building_code").alias("_code"), keys.staff_key(F.col("department_name")).alias("_staff_key"))
    # A few rows for each building: the records behind every key that its staff get.
    counted = placed.groupBy("_code", "_staff_key").agg(F.count(F.lit(1)).alias("_n"))
    counted = counted.join(known, F.col("_staff_key").eqNullSafe(F.col("_known")), "left").withColumn(
        "_lost", F.col("_known").isNull())
    rows = schools.select("school_code", "school_name", "school_key").distinct().join(
        counted, F.col("school_code") == F.col("_code"), "left")
    n = F.coalesce("_n", F.lit(0))
    other = ~F.col("_lost") & ~F.col("_staff_key").eqNullSafe(F.col("school_key"))
    return rows.groupBy("school_code", "school_name").agg(
        F.sum(n).alias("staff_records"), F.sum(F.when(F.col("_lost"), n).otherwise(0)).alias("unmatched"),
        F.sum(F.when(other, n).otherwise(0)).alias("elsewhere"),
    ).withColumn("unmatched_share", ratio(F.col("unmatched"), F.col("staff_records")))


def ship_date_contradictions(backfilled: DataFrame, moves: DataFrame, scans: DataFrame) -> DataFrame:
    """Devices that were seen before the day on which they are said to have been shipped.

    A serial's first sighting is the earliest of its audits, feed events and
    inventory counts, reduced inside each task before rows meet by serial.
    """
    def sightings(df: DataFrame, day: Column) -> DataFrame:
        return df.select(F.upper(clean_text("serial")).alias("serial"), day.alias("day"))

    seen = (sightings(scans, F.col("audit_date")).unionByName(sightings(moves, F.to_date("event_time")))
            .unionByName(sightings(backfilled, F.to_date("last_audit"))))
    first_seen = seen.filter(F.col("serial") != F.lit("")).groupBy("serial").agg(F.min("day").alias("first_seen"))
    source = F.when(F.col("shipping_date") == F.lit(""), "vendor").otherwise("inventory")
    shipped = backfilled.withColumns({"serial": F.upper("serial"), "date_source": source}).filter(
        F.col("ship_date").isNotNull() & (F.col("serial") != F.lit(""))).groupBy(
        "serial", "ship_date", "date_source").agg(F.count(F.lit(1)).alias("lines"))
    early = shipped.join(first_seen, "serial").filter(F.col("ship_date") > F.col("first_seen"))
    return early.select("serial", "ship_date", "date_source", "first_seen",
                        F.date_diff("ship_date", "first_seen").alias("days_early"), "lines")
