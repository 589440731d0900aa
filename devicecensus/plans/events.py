"""The device event feed: moves, repairs and retirements of devices.

The feed is delivered at least once (a redelivered event is an identical
row with the same event_id) and partly late.  Every query here first keeps
one row per event_id, then works per device (serial) or per site.  Per
device state is always reduced with grouped ``max_by``/``min_by`` so that
partial aggregation happens before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devicecensus.functions import school_keys as keys
from devicecensus.functions.conditions import count_where, ratio, whole_quotient
from devicecensus.functions.text import trim_chars
from devicecensus.operators.relational import MAX_BROADCAST_ROWS, broadcast_fits
from devicecensus.operators.sequences import neighbour_within_key
from devicecensus.plans.reports import with_asset_class


def device_serial(c: Column) -> Column:
    """Serial as a device identity: trimmed of spaces and tabs, upper-cased."""
    return F.upper(trim_chars(c))


def unique_events(moves: DataFrame) -> DataFrame:
    """One row per event_id; copies of a redelivered event collapse map-side."""
    return moves.dropDuplicates(["event_id"])


def late_event_report(moves: DataFrame) -> DataFrame:
    """Delivery delay per source system and month of the event."""
    events = unique_events(moves)
    delay = F.unix_micros("received_at") - F.unix_micros("event_time")
    return events.groupBy("source_system", F.trunc("event_time", "month").cast("date").alias("month")).agg(
        F.count(F.lit(1)).alias("events"),
        count_where(delay > F.lit(86_400_000_000)).alias("late_1d"),
        count_where(delay > F.lit(604_800_000_000)).alias("late_7d"),
        whole_quotient(F.max(delay), F.lit(1_000_000)).alias("max_delay_s"),
    )


def _site_key(location: Column) -> Column:
    return keys.inventory_key(keys.inventory_display_name(trim_chars(location)))


def site_transfer_matrix(moves: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Transfers between reconciled school keys, with distinct devices moved.

    Site names are reduced to keys once per distinct name; the lookup is
    broadcast after a size check and joined for both ends of the move.
    """
    transfers = unique_events(moves).filter(
        (F.upper(F.col("event_type")) == F.lit("TRANSFER")) & F.col("from_location").isNotNull())
    names = (transfers.select(F.col("from_location").alias("_src"))
             .unionByName(transfers.select(F.col("to_location").alias("_src"))).distinct())
    lookup = names.select("_src", _site_key(F.col("_src")).alias("_key"))
    if broadcast_fits({"sites": lookup}, max_rows)["sites"]:
        lookup = F.broadcast(lookup)
        src, dst = lookup.alias("s"), lookup.alias("d")
        moved = (transfers
                 .join(src, F.col("from_location").eqNullSafe(F.col("s._src")), "left")
                 .join(dst, F.col("to_location").eqNullSafe(F.col("d._src")), "left")
                 .select(F.col("s._key").alias("from_key"), F.col("d._key").alias("to_key"), "serial"))
    else:
        moved = transfers.select(_site_key(F.col("from_location")).alias("from_key"),
                                 _site_key(F.col("to_location")).alias("to_key"), "serial")
    return moved.groupBy("from_key", "to_key").agg(
        F.count(F.lit(1)).alias("transfers"), F.count_distinct("serial").alias("devices"))


def _latest(events: DataFrame, value_cols: list[str]) -> DataFrame:
    """Per serial, the values of its latest event by (event_time, event_id)."""
    order = F.struct("event_time", "event_id")
    picked = F.max_by(F.struct(*[F.col(c) for c in value_cols]), order).alias("_v")
    return events.groupBy("serial").agg(picked).select("serial", *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def device_events(moves: DataFrame) -> DataFrame:
    """Unique events of known devices, serial normalized."""
    events = unique_events(moves).filter(F.col("serial").isNotNull())
    return events.withColumn("serial", device_serial(F.col("serial")))


DEFAULT_AS_OF = "2018-01-01 00:00:00"


def site_counts_as_of(devices: DataFrame, moves: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Lines per site at moment ``as_of`` (in the session's time zone), moving lines by the events known then.

    Only lines with a serial take part in the join with the per-device
    latest event; lines without one keep their own site and skip the
    shuffle, so a flood of blank serials cannot skew it.
    """
    known = device_events(moves).filter(F.col("event_time") <= F.lit(as_of).cast("timestamp"))
    latest = _latest(known, ["to_location"]).select(
        F.col("serial").alias("_serial"), trim_chars(F.col("to_location")).alias("_moved_to"))
    serial = device_serial(F.col("serial"))
    lines = devices.select(serial.alias("_serial"), trim_chars(F.col("location_name")).alias("_own"))
    has_serial = F.col("_serial").isNotNull() & (F.col("_serial") != F.lit(""))
    with_serial = lines.filter(has_serial).join(latest, "_serial", "left")
    without = lines.filter(~F.coalesce(has_serial, F.lit(False))).withColumn("_moved_to", F.lit(None).cast("string"))
    placed = with_serial.unionByName(without)
    moved = F.col("_moved_to").isNotNull()
    site = F.when(moved, F.col("_moved_to")).otherwise(F.col("_own"))
    return placed.groupBy(site.alias("site")).agg(
        F.count(F.lit(1)).alias("lines"), count_where(moved).alias("moved"))


LOCATION_SCHEMA = ("serial string, location string, room string, event_type string, event_time timestamp, "
                   "event_id bigint, retired boolean")


def current_locations(events: DataFrame) -> DataFrame:
    """One row per serial from its latest event (ties: larger event_id)."""
    latest = _latest(events, ["to_location", "to_room", "event_type", "event_time", "event_id"])
    return latest.select(
        "serial", trim_chars(F.col("to_location")).alias("location"), F.col("to_room").alias("room"),
        "event_type", "event_time", "event_id",
        F.coalesce(F.upper(F.col("event_type")) == F.lit("RETIRE"), F.lit(False)).alias("retired"))


def merge_current_locations(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of raw feed rows into the current-location table.

    The stored row competes with the batch's events on (event_time,
    event_id), so a late, older event changes nothing, and replaying a batch
    yields the same table.
    """
    incoming = device_events(batch).select(
        "serial", "to_location", "to_room", "event_type", "event_time", "event_id")
    if current is not None:
        stored = current.select("serial", F.col("location").alias("to_location"), F.col("room").alias("to_room"),
                                "event_type", "event_time", "event_id")
        incoming = stored.unionByName(incoming)
    return current_locations(incoming)


SITE_EVENT_SCHEMA = "serial string, to_location string, event_time timestamp, event_id bigint"
HISTORY_SCHEMA = ("serial string, location string, valid_from timestamp, valid_to timestamp, event_id bigint, "
                  "is_current boolean")


def merge_site_events(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Add a batch of raw feed rows to the events that the histories are made of, each event once."""
    incoming = device_events(batch).select("serial", "to_location", "event_time", "event_id")
    return unique_events(stored.unionByName(incoming))


# Serials are counted in so many groups; groups with more events than one task should order are busy.
SERIAL_GROUPS = 1 << 16
BUSY_EVENTS = 200_000


def location_history(events: DataFrame, busy_events: int = BUSY_EVENTS) -> DataFrame:
    """Validity intervals of each device's site from its unique events.

    A row starts at the first event of a serial and at every event whose
    trimmed site differs from the previous event's.  Each serial's events are
    shuffled once and ordered in one task, except for serials with a huge share
    of the feed, which are spread over many tasks.
    """
    rows = events.select("serial", trim_chars(F.col("to_location")).alias("location"), "event_time", "event_id")
    group = F.pmod(F.xxhash64("serial"), F.lit(SERIAL_GROUPS))
    busy = [r[0] for r in rows.groupBy(group.alias("group")).count().filter(
        F.col("count") > busy_events).select("group").collect()]
    if not busy:
        return _history_by_serial(rows)
    is_busy = group.isin(busy)
    return _history_by_serial(rows.filter(~is_busy)).unionByName(_history_by_hour(rows.filter(is_busy)))


def _history_by_serial(rows: DataFrame) -> DataFrame:
    own = Window.partitionBy("serial").orderBy("event_time", "event_id")
    marked = rows.withColumns({"_place": F.row_number().over(own), "_prev": F.lag("location").over(own)})
    changes = marked.filter((F.col("_place") == 1) | ~F.col("location").eqNullSafe(F.col("_prev")))
    return changes.select(
        "serial", "location", F.col("event_time").alias("valid_from"),
        F.lead("event_time").over(own).alias("valid_to"), "event_id",
        F.lead(F.lit(1)).over(own).isNull().alias("is_current"))


def _history_by_hour(rows: DataFrame) -> DataFrame:
    """The same from neighbours within a serial's hours, stitched across hours."""
    marked = neighbour_within_key(rows, "serial", ["event_time", "event_id"], _hour(), "location", "_prev")
    changes = marked.filter(~F.col("_has__prev") | ~F.col("location").eqNullSafe(F.col("_prev")))
    return _close_intervals(changes.drop("_prev", "_has__prev"))


def _hour() -> Column:
    return F.date_trunc("hour", F.col("event_time"))


def _close_intervals(changes: DataFrame) -> DataFrame:
    closed = neighbour_within_key(changes, "serial", ["event_time", "event_id"], _hour(), "event_time",
                                  "_next", direction="next")
    return closed.select(
        "serial", "location", F.col("event_time").alias("valid_from"), F.col("_next").alias("valid_to"),
        "event_id", (~F.col("_has__next")).alias("is_current"))


def coverage_excluding_retired(fact: DataFrame, locations: DataFrame, min_devices: int = 2,
                               classes: tuple[str, ...] = ("laptop", "desktop"),
                               max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Laptop and desktop coverage once retired devices are taken out.

    Only fact rows with a serial meet the retired list (a broadcast when it
    is small enough, a shuffle join otherwise); rows without a serial stay.
    """
    retired = locations.filter(F.col("retired")).select(F.col("serial").alias("_rs"), F.lit(True).alias("_ret"))
    if broadcast_fits({"retired": retired}, max_rows)["retired"]:
        retired = F.broadcast(retired)
    rows = with_asset_class(fact).filter(F.col("asset_class").isin(list(classes)))
    rows = rows.withColumn("_s", device_serial(F.col("serial")))
    has_serial = F.col("_s").isNotNull() & (F.col("_s") != F.lit(""))
    flagged = rows.filter(has_serial).join(retired, F.col("_s") == F.col("_rs"), "left").drop("_rs").unionByName(
        rows.filter(~F.coalesce(has_serial, F.lit(False))).withColumn("_ret", F.lit(None).cast("boolean")))
    gone = F.coalesce(F.col("_ret"), F.lit(False))
    kept_pop = F.when(~gone, F.col("population").cast("double"))
    kept_enr = F.when(~gone, F.col("enrolled").cast("double"))
    agg = flagged.groupBy("asset_class", "school_name", "level_text").agg(
        count_where(~gone).alias("device_count"),
        count_where(gone).alias("retired_removed"),
        F.count(kept_pop).alias("_pop_n"), F.avg(kept_pop).alias("_pop"),
        F.count(kept_enr).alias("_enr_n"), F.avg(kept_enr).alias("_enr"),
    )
    agg = agg.filter(F.col("device_count") >= F.lit(min_devices))
    pop = F.when(F.col("_pop_n") == F.col("device_count"), F.col("_pop"))
    enr = F.when(F.col("_enr_n") == F.col("device_count"), F.col("_enr"))
    return agg.select("asset_class", "school_name", "level_text", "device_count", "retired_removed",
                      ratio(pop, F.col("device_count")).alias("people_per_device"),
                      ratio(enr, F.col("device_count")).alias("students_per_device"))
