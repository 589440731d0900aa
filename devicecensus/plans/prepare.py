"""From raw sources to the device-level fact behind every report.

Shape of the job at scale: the inventory and the vendor lookup grow with the
district; enrollment, budget and staff are per-school dimensions.  The plan
therefore never shuffles the inventory for a dimension: each dimension goes
through a size-checked broadcast.  The one join between two growing tables
(inventory to vendor lookup, by serial) is a broadcast when the de-duplicated
lookup is small enough, and otherwise a shuffle join restricted to the lines
that actually need a vendor date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devicecensus.functions import rules
from devicecensus.functions import school_keys as keys
from devicecensus.functions.dates import before_flag, parse_mdy
from devicecensus.operators.relational import (
    MAX_BROADCAST_ROWS,
    broadcast_fits,
    checked_broadcast,
    distinct_lookup,
    first_per_key,
    join_lookup,
)
from devicecensus.sources.tables import Sources


def first_vendor_dates(vendor_dates: DataFrame) -> DataFrame:
    """One lookup row per service tag: the first in file order, even if blank."""
    first = first_per_key(vendor_dates, "service_tag", "row_id", ["system_ship_date"])
    return first.select("service_tag", "system_ship_date")


def backfill_ship_dates(devices: DataFrame, vendor_dates: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                        lookup: DataFrame | None = None, small: bool | None = None) -> DataFrame:
    """Fill blank ship dates from the vendor lookup, then parse every date.

    Only an empty ``shipping_date`` is filled; NULL (or ``NA``) stays missing.
    The serial matches the tag exactly, NULL matching NULL.  Adds
    ``date_text`` (the text that was parsed) and ``ship_date``.  The row
    count equals the input's.  ``lookup`` and ``small`` let a caller pass a
    lookup it has already built and size-checked.
    """
    if lookup is None:
        lookup = first_vendor_dates(vendor_dates)
    if small is None:
        lookup, small = checked_broadcast(lookup, max_rows)
    elif small:
        lookup = F.broadcast(lookup)
    blank = F.col("shipping_date") == F.lit("")
    cond = F.col("serial").eqNullSafe(F.col("service_tag"))
    if small:
        joined = devices.join(lookup, cond, "left")
        filled = joined.withColumn(
            "date_text", F.when(blank, F.col("system_ship_date")).otherwise(F.col("shipping_date")))
    else:
        # Lines that carry their own date (or none at all) never need the
        # lookup, so only blank-dated lines take part in the shuffle join.
        # Lines without a serial would all hash to one reducer; they can only
        # match the lookup's NULL-tag row, of which there is at most one (the
        # lookup has one row per tag), so they join that row by broadcast.
        needs = devices.filter(blank)
        has_tag = F.col("service_tag").isNotNull()
        keyed = needs.filter(F.col("serial").isNotNull()).join(lookup.filter(has_tag), cond, "left")
        unkeyed = needs.filter(F.col("serial").isNull()).join(F.broadcast(lookup.filter(~has_tag)), cond, "left")
        needs = keyed.unionByName(unkeyed).withColumn("date_text", F.col("system_ship_date"))
        rest = devices.filter(~F.coalesce(blank, F.lit(False)))
        rest = rest.withColumn("date_text", F.col("shipping_date"))
        filled = needs.unionByName(rest, allowMissingColumns=True)
    filled = filled.drop("service_tag", "system_ship_date")
    return filled.withColumn("ship_date", parse_mdy(F.col("date_text")))


def _location_columns(location: Column) -> dict[str, Column]:
    # In order: the key is derived from the added display name, and the
    # building year (one branch per building) from the added key.
    return {
        "school_name": keys.inventory_display_name(location),
        "school_key": keys.inventory_key(F.col("school_name")),
        "level": keys.level_guess(location),
        "modernized_year": keys.building_year("school_key"),
    }


def site_lookup(devices: DataFrame) -> DataFrame:
    """Display name, key, level and building year per distinct site name."""
    return distinct_lookup(devices, "location_name", _location_columns)


def join_site_names(lines: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Attach school_name, school_key, level and building year to any lines."""
    sites = site_lookup(lines)
    small = broadcast_fits({"sites": sites}, max_rows)["sites"]
    return join_lookup(lines, "location_name", sites, small, _location_columns)


def prepare_inventory(backfilled: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                      sites: DataFrame | None = None, small: bool | None = None) -> DataFrame:
    """Classify devices and key them to schools; drop non-school sites.

    The name chain runs once per distinct site name and is joined back by a
    broadcast; if there are too many distinct names it runs inline instead.
    A NULL key is kept.
    """
    if sites is None:
        sites = site_lookup(backfilled)
        small = broadcast_fits({"sites": sites}, max_rows)["sites"]
    keyed = join_lookup(backfilled, "location_name", sites, bool(small), _location_columns)
    ship = F.col("ship_date")
    devices = keyed.withColumns({
        "asset_group": keys.asset_group(F.col("asset_type")),
        "classroom": keys.classroom_flag(F.col("room")),
        "over3": before_flag(ship, rules.OVER3_CUTOFF),
        "over4": before_flag(ship, rules.OVER4_CUTOFF),
    })
    return devices.filter(~keys.is_excluded_site(F.col("school_key")))


def prepare_enrollment(enrollment: DataFrame, agency: str = rules.DEFAULT_AGENCY,
                       above: int = rules.MIN_ENROLLMENT_EXCLUSIVE, names: bool = False) -> DataFrame:
    """The agency's schools with more than ``above`` students, keyed.

    Grade-band sums are NULL when any grade in the band is NULL.  With ``names``
    the school's code and name come first.
    """
    kept = enrollment.filter((F.col("lea_name") == F.lit(agency)) & (F.col("enrolled") > F.lit(above)))

    def band(first: int) -> Column:
        total = F.col(f"x{first:02d}")
        for g in range(first + 1, 13):
            total = total + F.col(f"x{g:02d}")
        return total

    return kept.select(
        *(["school_code", "school_name"] if names else []),
        keys.enrollment_key(F.col("school_name")).alias("school_key"),
        "enrolled",
        band(3).alias("enrolled_3_12"),
        band(6).alias("enrolled_6_12"),
    )


def prepare_at_risk(budget: DataFrame, year: int = rules.AT_RISK_YEAR) -> DataFrame:
    """One budget year's rows, keyed; duplicate keys are kept on purpose."""
    return budget.filter(F.col("budget_year") == F.lit(year)).select(
        keys.budget_key(F.col("school_name")).alias("school_key"), "at_risk_pct", "level_text")


def prepare_staff(staff: DataFrame) -> DataFrame:
    """Staff records per school key (every record counts, blank key included)."""
    keyed = staff.select(keys.staff_key(F.col("department_name")).alias("school_key"))
    return keyed.groupBy("school_key").agg(F.count(F.lit(1)).alias("staff_n"))


FACT_COLUMNS = [
    "serial", "school_name", "school_key", "asset_group", "ship_date", "ship_year", "classroom",
    "over3", "over4", "enrolled", "at_risk_pct", "level_text", "staff_n", "population",
]


def asset_fact(devices: DataFrame, enrollment: DataFrame, at_risk: DataFrame, staff: DataFrame,
               levels: list[str] | None = None, max_rows: int = MAX_BROADCAST_ROWS,
               fits: dict[str, bool] | None = None) -> DataFrame:
    """Device x matching enrollment row x matching at-risk row, with staff.

    Keys match null-safely.  Devices without an enrollment match drop out;
    a missing staff match leaves ``staff_n`` and ``population`` NULL.  Only
    rows of the kept official levels remain.  Every dimension is joined by a
    size-checked broadcast, so the device side is never shuffled here.
    Besides the fact columns the frame carries ``manufacturer``, ``level``,
    ``modernized_year`` and the raw columns for reports that need them.
    """
    levels = levels or rules.KEPT_LEVELS
    enr = enrollment.select("school_key", "enrolled")
    risk = at_risk.select("school_key", "at_risk_pct", "level_text")
    stf = staff.select("school_key", "staff_n")
    if fits is None:
        fits = broadcast_fits({"enrollment": enr, "at_risk": risk, "staff": stf}, max_rows)
    if fits["enrollment"]:
        enr = F.broadcast(enr)
    if fits["at_risk"]:
        risk = F.broadcast(risk)
    if fits["staff"]:
        stf = F.broadcast(stf)

    fact = devices.join(enr.withColumnRenamed("school_key", "_ek"),
                        F.col("school_key").eqNullSafe(F.col("_ek")), "inner").drop("_ek")
    fact = fact.join(risk.withColumnRenamed("school_key", "_rk"),
                     F.col("school_key").eqNullSafe(F.col("_rk")), "left").drop("_rk")
    fact = fact.join(stf.withColumnRenamed("school_key", "_sk"),
                     F.col("school_key").eqNullSafe(F.col("_sk")), "left").drop("_sk")
    fact = fact.filter(F.col("level_text").isin(levels))
    return fact.withColumns({
        "population": F.col("staff_n") + F.col("enrolled"),
        "ship_year": F.year("ship_date"),
    })


def build_fact(src: Sources, agency: str = rules.DEFAULT_AGENCY, max_rows: int = MAX_BROADCAST_ROWS,
               dates: bool = True) -> DataFrame:
    """The whole preparation, with every broadcast size-checked in one job.

    Nothing is cached: a cached lookup would outlive a replaced input file.
    Without ``dates`` the vendor lookup is not read and ship dates are NULL,
    for reports that only count devices.
    """
    vendor = first_vendor_dates(src.vendor_dates)
    sites = site_lookup(src.devices)
    enrollment = prepare_enrollment(src.enrollment, agency)
    at_risk = prepare_at_risk(src.budget)
    staff = prepare_staff(src.staff)
    sides = {"sites": sites, "enrollment": enrollment, "at_risk": at_risk, "staff": staff}
    fits = broadcast_fits(sides | ({"vendor": vendor} if dates else {}), max_rows)
    if dates:
        backfilled = backfill_ship_dates(src.devices, src.vendor_dates, max_rows, lookup=vendor, small=fits["vendor"])
    else:
        backfilled = src.devices.withColumn("ship_date", F.lit(None).cast("date"))
    devices = prepare_inventory(backfilled, max_rows, sites=sites, small=fits["sites"])
    return asset_fact(devices, enrollment, at_risk, staff, max_rows=max_rows, fits=fits)


def build_inventory(src: Sources, max_rows: int = MAX_BROADCAST_ROWS, dates: bool = True) -> DataFrame:
    """Backfilled, classified and keyed devices, before any school join.

    Without ``dates`` the vendor lookup is not read and ship dates are NULL.
    """
    sites = site_lookup(src.devices)
    if not dates:
        small = broadcast_fits({"sites": sites}, max_rows)["sites"]
        return prepare_inventory(src.devices.withColumn("ship_date", F.lit(None).cast("date")), max_rows, sites=sites,
                                 small=small)
    vendor = first_vendor_dates(src.vendor_dates)
    fits = broadcast_fits({"vendor": vendor, "sites": sites}, max_rows)
    backfilled = backfill_ship_dates(src.devices, src.vendor_dates, max_rows, lookup=vendor, small=fits["vendor"])
    return prepare_inventory(backfilled, max_rows, sites=sites, small=fits["sites"])
