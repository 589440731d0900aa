"""Full audits of the inventory: compared with each other and with the inventory itself.

An audit is a list of scans, one for each device found.  Devices are told apart
by serial, and everything about a serial is gathered in one aggregation instead
of joining audits with each other.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devicecensus.functions import school_keys as keys
from devicecensus.functions.conditions import count_where, ratio, strict_mean
from devicecensus.plans import prepare
from devicecensus.plans.reports import COVERAGE_KEYS, with_asset_class


def audit_span(scans: DataFrame, from_date: date | None = None, to_date: date | None = None) -> tuple[date, date]:
    """The two audit dates to compare: as given, else the earliest and the latest."""
    first, last = scans.agg(F.min("audit_date"), F.max("audit_date")).first()
    return from_date or first, to_date or last


def has_serial(serial: Column) -> Column:
    """Whether a device can be told by its serial."""
    return F.coalesce(serial != F.lit(""), F.lit(False))


def reconcile_audits(scans: DataFrame, from_date: date | None = None, to_date: date | None = None) -> DataFrame:
    """What became of every serial between two audits: added, missing, moved or kept.

    Scans are cleaned rows (see ``read_audit_scans``).  Of several scans of a
    serial in one audit the last one counts.  Scans without a serial are left out.
    """
    from_date, to_date = audit_span(scans, from_date, to_date)
    both = scans.filter(F.col("audit_date").isin(from_date, to_date) & has_serial(F.col("serial")))
    found = prepare.join_site_names(both).select(
        F.upper("serial").alias("serial"), "audit_date", "scan_id",
        F.struct("school_key", keys.asset_group(F.col("asset_type")).alias("asset_group")).alias("scan"))

    def last_scan(day: date) -> Column:
        return F.max_by("scan", F.when(F.col("audit_date") == F.lit(day), F.col("scan_id")))

    each = found.groupBy("serial").agg(last_scan(from_date).alias("before"), last_scan(to_date).alias("after"))
    moved = ~F.col("before.school_key").eqNullSafe(F.col("after.school_key"))
    outcome = (F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "missing")
               .when(moved, "moved").otherwise("kept"))
    return each.select("serial", F.coalesce("after", "before")["asset_group"].alias("asset_group"),
                       F.col("before.school_key").alias("from_key"), F.col("after.school_key").alias("to_key"),
                       outcome.alias("outcome"))


def inventory_versus_audit(inventory: DataFrame, scans: DataFrame, audit_date: date | None = None) -> DataFrame:
    """Per school, how many listed devices an audit found there, elsewhere or nowhere.

    For each serial, the schools that list it are looked up in the set of schools
    where it was scanned.  Both sets hold a school once, so repeated lines or
    scans add nothing.
    """
    audit_date = audit_date or scans.agg(F.max("audit_date")).first()[0]
    scanned = prepare.join_site_names(scans.filter(F.col("audit_date") == F.lit(audit_date)))
    listed = F.struct("school_key")  # in a struct, so that sets keep the NULL key
    rows = (inventory.select("serial", listed.alias("listed"), F.lit(None).cast("struct<school_key:string>").alias("seen"))
            .unionByName(scanned.select("serial", F.lit(None).cast("struct<school_key:string>").alias("listed"),
                                        F.struct("school_key").alias("seen"))))
    per_serial = rows.filter(has_serial(F.col("serial"))).groupBy(F.upper("serial").alias("serial")).agg(
        F.collect_set("listed").alias("listed"), F.collect_set("seen").alias("seen"))
    placed = per_serial.select(F.explode("listed").alias("at"), "seen").select(
        F.col("at.school_key").alias("school_key"), F.lit(1).alias("serials"),
        F.array_contains("seen", F.col("at")).cast("int").alias("here"), (F.size("seen") > 0).cast("int").alias("anywhere"),
        F.lit(0).alias("no_serial"))
    nameless = inventory.filter(~has_serial(F.col("serial"))).select(
        "school_key", *[F.lit(0).alias(c) for c in ("serials", "here", "anywhere")], F.lit(1).alias("no_serial"))
    return placed.unionByName(nameless).groupBy("school_key").agg(
        F.sum("serials").alias("serials"), F.sum("here").alias("found_here"),
        F.sum(F.col("anywhere") - F.col("here")).alias("found_elsewhere"),
        F.sum(F.col("serials") - F.col("anywhere")).alias("not_found"), F.sum("no_serial").alias("no_serial"),
    ).withColumn("not_found_share", ratio(F.col("not_found"), F.col("serials")))


def coverage_change(scans: DataFrame, enrollment: DataFrame, at_risk: DataFrame, staff: DataFrame,
                    from_date: date | None = None, to_date: date | None = None, min_devices: int = 2) -> DataFrame:
    """Change in people per device between two audits, per class, school and official level.

    Each scan stands for a device line of the fact, and both audits go through it
    together.  Fewer than ``min_devices`` scans give no ratio.
    """
    from_date, to_date = audit_span(scans, from_date, to_date)
    lines = scans.filter(F.col("audit_date").isin(from_date, to_date)).withColumns(
        {"room": F.lit(None).cast("string"), "ship_date": F.lit(None).cast("date")})
    fact = with_asset_class(prepare.asset_fact(prepare.prepare_inventory(lines), enrollment, at_risk, staff))
    counted = fact.groupBy(*COVERAGE_KEYS).agg(
        strict_mean(F.col("at_risk_pct")).alias("at_risk"),
        strict_mean(F.col("population").cast("double")).alias("population"),
        count_where(F.col("audit_date") == F.lit(from_date)).alias("from_count"),
        count_where(F.col("audit_date") == F.lit(to_date)).alias("to_count"))
    for end in ("from", "to"):
        count = F.col(f"{end}_count")
        counted = counted.withColumn(f"{end}_ppd", F.when(count >= min_devices, ratio(F.col("population"), count)))
    return counted.withColumn("change", F.col("to_ppd") - F.col("from_ppd"))
