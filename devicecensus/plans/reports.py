"""Coverage, age and completeness reports over the device fact.

The reference builds one table per device class by filtering the fact again
for each class.  Here the class is a grouping key, so one aggregation (one
scan of the fact) yields every class at once; filtering on the class gives
the per-class table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devicecensus.functions import rules
from devicecensus.functions import school_keys as keys
from devicecensus.functions.conditions import count_rows, count_where, null_share, ratio, strict_mean
from devicecensus.functions.dates import median_date

COVERAGE_KEYS = ["asset_class", "school_name", "level_text"]
COVERAGE_COLUMNS = COVERAGE_KEYS + [
    "device_count", "population", "enrolled", "at_risk", "people_per_device", "students_per_device"]


def with_asset_class(fact: DataFrame) -> DataFrame:
    """Fact rows of the five report classes, with their class."""
    return fact.withColumn("asset_class", keys.asset_class(F.col("asset_group"))).filter(
        F.col("asset_class").isNotNull())


def _coverage_aggregate(fact: DataFrame, old_before_year: int | None = None, by: Sequence[str] = (),
                        times: Column | None = None) -> DataFrame:
    measures = [
        count_rows(times).alias("device_count"),
        strict_mean(F.col("population").cast("double"), times).alias("population"),
        strict_mean(F.col("enrolled").cast("double"), times).alias("enrolled"),
        strict_mean(F.col("at_risk_pct"), times).alias("at_risk"),
    ]
    if old_before_year is not None:
        measures.append(count_where(F.col("ship_year") < F.lit(old_before_year), times).alias("old_count"))
    return with_asset_class(fact).groupBy(*by, *COVERAGE_KEYS).agg(*measures)


def _finish_coverage(agg: DataFrame, min_devices: int) -> DataFrame:
    kept = agg.filter(F.col("device_count") >= F.lit(min_devices))
    return kept.withColumns({
        "people_per_device": ratio(F.col("population"), F.col("device_count")),
        "students_per_device": ratio(F.col("enrolled"), F.col("device_count")),
    })


def device_coverage(fact: DataFrame, min_devices: int = 2) -> DataFrame:
    """People and students per device, per class, school and official level.

    Means are strict: one NULL population (a school without staff match)
    makes the group's population and people-per-device NULL.  Groups with
    fewer than ``min_devices`` devices are left out.  Ordered within a class
    by people per device, NULL last.
    """
    out = _finish_coverage(_coverage_aggregate(fact), min_devices).select(*COVERAGE_COLUMNS)
    return out.orderBy("asset_class", F.col("people_per_device").asc_nulls_last(), "school_name", "level_text")


def class_coverage(coverage: DataFrame, asset_class: str) -> DataFrame:
    """One class's coverage table, as the reference reports it."""
    return coverage.filter(F.col("asset_class") == F.lit(asset_class)).drop("asset_class").orderBy(
        F.col("people_per_device").asc_nulls_last(), "school_name", "level_text")


def coverage_distribution(coverage: DataFrame) -> DataFrame:
    """The points the five coverage charts plot: schools with a known ratio."""
    return coverage.filter(F.col("people_per_device").isNotNull()).select(
        "asset_class", "level_text", "school_name", "people_per_device")


def _age_rows(fact: DataFrame, groups: list[str], dated: bool) -> DataFrame:
    rows = fact.filter(F.col("asset_group").isin(groups))
    return rows.filter(F.col("ship_date").isNotNull()) if dated else rows


def age_summary(fact: DataFrame, groups: list[str] | None = None, by: Sequence[str] = (),
                times: Column | None = None, medians: DataFrame | None = None) -> DataFrame:
    """Earliest, median and latest ship date per group and school (dated rows).

    This and the next three reports take further columns ``by`` which they group,
    for facts that hold several versions of each device, and a column ``times``, for
    facts that hold equal devices once with their number.  ``medians`` has each group's
    median day number (``median_days``) where that is known from elsewhere.
    """
    groups = groups or rules.AGE_REPORT_GROUPS
    own = [*by, "asset_group", "school_name"]
    measures = [
        F.min("ship_date").alias("min_ship"),
        F.max("ship_date").alias("max_ship"),
        strict_mean(F.col("at_risk_pct"), times).alias("at_risk"),
    ]
    if medians is None:
        measures.append(median_date(F.col("ship_date"), times)[0].alias("_median_days"))
    agg = _age_rows(fact, groups, dated=True).groupBy(*own).agg(*measures)
    if medians is not None:
        same = [F.col(f"a.{c}").eqNullSafe(F.col(f"m.{c}")) for c in own]
        agg = agg.alias("a").join(medians.alias("m"), same).select("a.*", F.col("m.median_days").alias("_median_days"))
    median_ship = F.date_from_unix_date(F.floor("_median_days").cast("int"))
    out = agg.withColumn("median_ship", median_ship).withColumn("median_year", F.year("median_ship"))
    return out.orderBy(*by, "asset_group", "_median_days", "school_name").select(
        *by, "asset_group", "school_name", "min_ship", "median_ship", "max_ship", "at_risk", "median_year")


def missing_date_share(fact: DataFrame, groups: list[str] | None = None,
                       columns: dict[str, str] | None = None, by: Sequence[str] = (),
                       times: Column | None = None) -> DataFrame:
    """Share of each school's devices of a group with no value in a column.

    ``columns`` names the result for each column; by default it is the share
    with no usable ship date.
    """
    groups = groups or rules.AGE_REPORT_GROUPS
    columns = columns or {"ship_date": "missing_share"}
    return _age_rows(fact, groups, dated=False).groupBy(*by, "asset_group", "school_name").agg(
        *[null_share(F.col(c), times).alias(name) for c, name in columns.items()]).orderBy(
            *by, "asset_group", "school_name")


def age_split(fact: DataFrame, groups: list[str] | None = None, cutoff_year: int = 2015,
              by: Sequence[str] = (), times: Column | None = None) -> DataFrame:
    """Dated devices before ``cutoff_year`` and from it on; empty buckets absent."""
    groups = groups or rules.AGE_REPORT_GROUPS
    flag = (F.col("ship_year") < F.lit(cutoff_year)).cast("int").alias("before_cutoff")
    return _age_rows(fact, groups, dated=True).groupBy(*by, "asset_group", flag).agg(
        count_rows(times).alias("device_count")).orderBy(*by, "asset_group", "before_cutoff")


def old_device_share(fact: DataFrame, cutoff_year: int = 2011, min_devices: int = 2,
                     classes: dict[str, str] | None = None, by: Sequence[str] = (),
                     times: Column | None = None) -> DataFrame:
    """Devices shipped before ``cutoff_year`` as a share of a covered school's devices.

    One row per coverage row of the given classes.  The old count spans every
    official level of the school name, and the denominator includes undated
    devices.  No old device gives NULL, not 0.  Coverage and old counts come
    from one aggregation of the fact; the per-school sum over levels is a
    window over that small aggregate.
    """
    classes = classes or {"laptop": "LAPTOP", "desktop": "DESKTOP"}
    agg = _coverage_aggregate(fact, old_before_year=cutoff_year, by=by, times=times)
    agg = agg.filter(F.col("asset_class").isin(list(classes)))
    per_school = Window.partitionBy(*by, "asset_class", "school_name")
    agg = agg.withColumn("old_all_levels", F.sum("old_count").over(per_school))
    covered = _finish_coverage(agg, min_devices)
    mapping = F.create_map(*[x for k, v in classes.items() for x in (F.lit(k), F.lit(v))])
    out = covered.select(
        *by,
        F.element_at(mapping, F.col("asset_class")).alias("asset_group"),
        "school_name",
        "level_text",
        ratio(F.nullif(F.col("old_all_levels"), F.lit(0)), F.col("device_count")).alias("old_share"),
    )
    return out.orderBy(*by, F.col("old_share").desc_nulls_last(), "asset_group", "school_name", "level_text")


def lookup_worklist(devices: DataFrame, groups: list[str] | None = None, manufacturer: str = "DELL") -> DataFrame:
    """Undated lines of one maker's laptops and desktops, to look up by serial.

    Blank and missing dates both count as undated.  Non-school sites are
    left out; a NULL site key is kept.
    """
    groups = groups or rules.AGE_REPORT_GROUPS
    undated = F.col("shipping_date").isNull() | (F.col("shipping_date") == F.lit(""))
    grp = keys.asset_group(F.col("asset_type"))
    rows = devices.filter(undated & (F.col("manufacturer") == F.lit(manufacturer)) & grp.isin(groups))
    key = keys.inventory_key(keys.inventory_display_name(F.col("location_name")))
    rows = rows.filter(~keys.is_excluded_site(key))
    return rows.select("serial", "location_name", "asset_type", "manufacturer", "shipping_date")
