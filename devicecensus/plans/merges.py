"""Upserts: keep a keyed table current as batches of source rows arrive.

Each merge is a pure function (stored rows, batch) -> new rows.  Tables are filed
in parts by a hash of their key, and a batch reads and rewrites only the parts
that its keys fall into.  New parts are committed runs, so the next batch starts
from stored rows and lineage never grows with the number of batches.  Replaying a
batch gives the same table, because every merge keeps a deterministic winner per key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from devicecensus.operators.relational import first_per_key
from devicecensus.plans.events import device_serial
from devicecensus.plans.quality import line_fingerprint
from devicecensus.sources.store import read_parts, write_parts


# Parts of a merged table.  More parts let a small batch rewrite less.
PARTS = 64


def part_of(key: Column, parts: int = PARTS) -> Column:
    """The part that a key's rows are filed in."""
    return F.pmod(F.xxhash64(key), F.lit(parts))


def merge_batch(spark: SparkSession, base: str, name: str, schema: str, batch: DataFrame, key: Column, own_key: str,
                merge: Callable[[DataFrame, DataFrame], DataFrame], parts: int = PARTS) -> list[int]:
    """Merge a batch into a stored table, and return the parts that were rewritten.

    ``key`` is the batch's key and ``own_key`` the table's column for it.  Only
    the part numbers of the batch's keys come to the driver.
    """
    touched = {r[0] for r in batch.select(part_of(key, parts)).distinct().collect()}
    merged = merge(read_parts(spark, base, name, schema, touched), batch)
    return write_parts(merged.withColumn("part", part_of(F.col(own_key), parts)), base, name)


def time_batches(df: DataFrame, column: str, months: int) -> Iterator[DataFrame]:
    """The rows in batches of whole calendar months, in order; rows without a time come first.

    Batches are plain ranges, which the scan uses to skip row groups.  Their
    number depends on the time that the column spans, not on the rows.
    """
    first, last, missing = df.select(*[F.trunc(f(column), "month").cast("string") for f in (F.min, F.max)],
                                     F.count_if(F.col(column).isNull())).first()
    if missing:
        yield df.filter(F.col(column).isNull())
    if first is None:
        return
    start, stop = (12 * day.year + day.month - 1 for day in map(date.fromisoformat, (first, last)))
    for month in range(start - start % months, stop + 1, months):
        edges = [F.lit(f"{at // 12:04d}-{at % 12 + 1:02d}-01").cast("timestamp") for at in (month, month + months)]
        yield df.filter((F.col(column) >= edges[0]) & (F.col(column) < edges[1]))


VENDOR_COLUMNS = ["service_tag", "row_id", "system_ship_date"]
VENDOR_SCHEMA = "service_tag string, row_id bigint, system_ship_date string"


def merge_vendor_lookups(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Each tag keeps the row with the smallest row_id seen in any batch."""
    rows = batch.select(*VENDOR_COLUMNS)
    if current is not None:
        rows = current.select(*VENDOR_COLUMNS).unionByName(rows)
    return first_per_key(rows, "service_tag", "row_id", ["system_ship_date"]).select(*VENDOR_COLUMNS)


EXPORT_COLUMNS = ["serial", "location_name", "asset_type", "manufacturer", "shipping_date", "room", "status",
                  "last_audit"]
EXPORT_SCHEMA = ", ".join(f"{c} {'timestamp' if c == 'last_audit' else 'string'}" for c in EXPORT_COLUMNS)


def split_export(devices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines with a serial (upper-cased) to merge, and lines without one."""
    lines = devices.withColumn("serial", device_serial(F.col("serial")))
    has_serial = F.col("serial").isNotNull() & (F.col("serial") != F.lit(""))
    return lines.filter(has_serial), lines.filter(~F.coalesce(has_serial, F.lit(False)))


def merge_inventory_export(current: DataFrame | None, lines: DataFrame) -> DataFrame:
    """Per serial, the line with the latest last_audit (NULL counts as oldest).

    Ties on last_audit are settled by a digest of the whole line, so the
    same export merged twice, or in parts, gives the same table.
    """
    rows = lines.select(*EXPORT_COLUMNS)
    if current is not None:
        rows = current.select(*EXPORT_COLUMNS).unionByName(rows)
    order = F.struct(F.col("last_audit").isNotNull(), F.col("last_audit"), line_fingerprint(rows, EXPORT_COLUMNS))
    best = rows.groupBy("serial").agg(F.max_by(F.struct(*EXPORT_COLUMNS), order).alias("_b"))
    return best.select(*[F.col(f"_b.{c}").alias(c) for c in EXPORT_COLUMNS])
