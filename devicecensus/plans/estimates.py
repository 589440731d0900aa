"""Approximate answers and samples for district-wide questions.

These use Spark's mergeable sketches (HyperLogLog++ for distinct counts,
the Greenwald-Khanna summary behind ``percentile_approx``), which keep a
bounded state per group however many rows arrive, and content-hashed
sampling that gives the same sample on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicecensus.functions import school_keys as keys
from devicecensus.functions.text import trim_chars
from devicecensus.plans.events import device_serial

PERCENTILES = [0.10, 0.25, 0.50, 0.75, 0.90]


def approx_distinct_serials_per_site(devices_raw: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct serials per school name (HyperLogLog++).

    A standard error of 1% keeps nearly every estimate within 5% of the
    exact count; small counts are exact in the sketch's sparse mode.
    """
    serial = device_serial(F.col("serial"))
    school = keys.inventory_display_name(trim_chars(F.col("location_name")))
    rows = devices_raw.select(school.alias("school_name"), serial.alias("serial"))
    rows = rows.filter(F.col("serial").isNotNull() & (F.col("serial") != F.lit("")))
    return rows.groupBy("school_name").agg(
        F.approx_count_distinct("serial", relative_sd).cast("bigint").alias("est_serials"))


def approx_ship_date_percentiles(inventory: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Ship-date deciles and quartiles per group, with an exact row count.

    ``percentile_approx`` returns values that occur in the data, with rank
    error at most n / accuracy.
    """
    dated = inventory.filter(F.col("ship_date").isNotNull())
    days = F.percentile_approx(F.unix_date("ship_date"), PERCENTILES, accuracy)
    agg = dated.groupBy("asset_group").agg(F.count(F.lit(1)).alias("n"), days.alias("_p"))
    names = ["p10", "p25", "p50", "p75", "p90"]
    return agg.select("asset_group", "n", *[
        F.date_from_unix_date(F.col("_p")[i]).alias(name) for i, name in enumerate(names)])


def approx_top_models(devices_raw: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most common models with their line counts.

    Counts come from a grouped count with map-side partial aggregation, so
    each task ships one row per model it saw; with a few thousand models at
    most that is as small as a sketch and has no error at all.
    """
    model = trim_chars(F.col("model"))
    rows = devices_raw.select(model.alias("model")).filter(F.col("model").isNotNull() & (F.col("model") != ""))
    counts = rows.groupBy("model").agg(F.count(F.lit(1)).alias("est_lines"))
    return counts.orderBy(F.desc("est_lines"), "model").limit(top)


def audit_sample(inventory: DataFrame, fraction: float = 0.05, seed: int = 2018) -> DataFrame:
    """A reproducible Bernoulli sample decided by each row's content and a seed.

    The 64-bit hash of (seed, row) is mapped to [0, 1); a row is kept when
    that value is below ``fraction``.  Repeated lines share the decision, and
    the sample does not depend on partitioning or on the order of rows.
    """
    cols = [F.col(c) for c in inventory.columns]
    h = F.xxhash64(F.lit(seed), *cols)
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return inventory.filter(u < F.lit(fraction)).select("serial", "school_name", "asset_group", "ship_date")
