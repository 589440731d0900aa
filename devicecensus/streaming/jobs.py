"""Streaming ingestion with exactly-once results across stops and restarts.

Every query keeps its progress in a checkpoint folder: the file source
records which files each micro-batch read, stateful operators (the
de-duplication sets) are stored per batch, and sinks either use Spark's file
sink log or write keyed, committed tables from ``foreachBatch`` so that a
replayed batch replaces its own output instead of adding to it.  Queries run
with an ``availableNow`` trigger: they process what has arrived, in batches
of bounded size, and stop; rerunning them with the same checkpoint picks up
only the new files.

De-duplication state holds a 32-byte digest per distinct line (or the
8-byte event id), never whole rows, so its size stays a small fraction of
the data it guards.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devicecensus.functions import school_keys as keys
from devicecensus.functions.conditions import count_where
from devicecensus.functions.text import trim_chars
from devicecensus.operators.relational import MAX_BROADCAST_ROWS, broadcast_fits
from devicecensus.plans.quality import line_fingerprint
from devicecensus.sources import schemas
from devicecensus.sources.store import current_parts, read_parts, read_table, write_table
from devicecensus.sources.tables import clean_text_columns


def single_file_source(path: str) -> str:
    """A glob matching exactly one file, for use as a file-stream source.

    File-stream sources read a folder (or glob) of arriving files; a landing
    folder is the usual source, and a single table file is wrapped this way.
    """
    return f"{path[:-1]}[{path[-1]}]"


def _run(writer, checkpoint: str, max_files: int | None):
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _device_lines(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schemas.DEVICES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    lines = clean_text_columns(reader.parquet(source).select(*schemas.DEVICE_COLUMNS))
    digest = F.unhex(line_fingerprint(lines, schemas.DEVICE_COLUMNS))
    return lines.withColumn("_line", digest).dropDuplicates(["_line"]).drop("_line")


def stream_devices_ingest(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                          max_files: int | None = None) -> DataFrame:
    """Append each distinct cleaned line once to the device table at ``table_path``."""
    lines = _device_lines(spark, source, max_files)
    _run(lines.writeStream.format("parquet").option("path", table_path).outputMode("append"), checkpoint, max_files)
    return spark.read.schema(lines.schema).parquet(table_path)


def stream_moves_dedup(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                       max_files: int | None = None) -> DataFrame:
    """Append each event_id of the feed once, however late it arrives."""
    reader = spark.readStream.schema(schemas.DEVICE_MOVES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    events = reader.parquet(source).dropDuplicates(["event_id"])
    _run(events.writeStream.format("parquet").option("path", table_path).outputMode("append"), checkpoint, max_files)
    return spark.read.schema(schemas.DEVICE_MOVES).parquet(table_path)


def stream_site_device_counts(spark: SparkSession, source: str, out_base: str, checkpoint: str,
                              max_files: int | None = None) -> DataFrame:
    """Running distinct-line counts per school name and device group.

    The counts are a complete, small table (one row per school and group);
    each micro-batch replaces it as a committed table, so a replayed batch
    rewrites the same counts rather than adding to them.
    """
    lines = _device_lines(spark, source, max_files)
    school = keys.inventory_display_name(F.col("location_name"))
    counts = lines.groupBy(school.alias("school_name"), keys.asset_group(F.col("asset_type")).alias("asset_group")) \
        .agg(F.count(F.lit(1)).alias("lines"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, out_base, "site_device_counts")

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, max_files)
    return read_table(spark, out_base, "site_device_counts")


def prior_max_by_order(df: DataFrame, order_col: str, value_col: str, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add ``_prior_max``: the largest value among rows strictly earlier in order.

    Rows sharing an ``order_col`` value cannot see each other.  The running
    maximum is computed on distinct order values in two levels: within each
    hour (a window partitioned by hour) and across hours (a window over one
    row per hour, so its size is bounded by the time span, not the rows).
    """
    hour = F.date_trunc("hour", F.col(order_col))
    per_value = df.groupBy(order_col).agg(F.max(value_col).alias("_m")).withColumn("_h", hour)
    # One row per order value, as the lookup has it, but without the running maxima.
    fits = broadcast_fits({"prior": per_value.select(order_col, "_m")}, max_rows)["prior"]
    within = Window.partitionBy("_h").orderBy(order_col)
    per_value = per_value.withColumns({
        "_in_hour": F.max("_m").over(within.rowsBetween(Window.unboundedPreceding, -1)),
        "_so_far": F.max("_m").over(within.rowsBetween(Window.unboundedPreceding, 0))})
    per_hour = per_value.groupBy("_h").agg(F.max("_so_far").alias("_hm"))
    across = Window.orderBy("_h").rowsBetween(Window.unboundedPreceding, -1)
    per_hour = per_hour.select("_h", F.max("_hm").over(across).alias("_before_hour"))
    # Every hour is found; as a left join it lets both sides share the rows dealt by hour.
    prior = per_value.join(per_hour, "_h", "left").select(
        F.col(order_col).alias("_o"), F.greatest("_in_hour", "_before_hour").alias("_prior_max"))
    if fits:
        prior = F.broadcast(prior)
    return df.join(prior, df[order_col] == prior["_o"], "left").drop("_o")


DAILY_SCHEMA = "to_location string, day date, arrivals bigint, events bigint"


class FeedProgress(NamedTuple):
    """How far the feed had come after a batch, in microseconds.

    ``max_before`` is the largest event time of the rows received before
    ``last_received``: all that a row received in that same instant may know.
    """

    last_received: int | None = None
    max_before: int | None = None
    max_event: int | None = None


PROGRESS_SCHEMA = "last_received bigint, max_before bigint, max_event bigint"


def _time(micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def _latest(*micros: int | None) -> int | None:
    return max((m for m in micros if m is not None), default=None)


def daily_moves_partial(batch: DataFrame, before: FeedProgress, lateness: str = "7 days") -> tuple[DataFrame, FeedProgress]:
    """Kept events of one micro-batch, counted per site and day, and the feed's progress after it.

    A row's watermark is the largest event_time received strictly before it
    (in earlier batches, summed up by ``before``, or earlier in this one) minus
    ``lateness``; a row older than its watermark is dropped as too late.

    The batch is ordered and counted once: the counts are persisted, for the caller to
    release, and also tell the progress.  Sites and days with dropped events only have 0 ``events``.
    """
    ordered = prior_max_by_order(batch, "received_at", "event_time")
    earlier = F.when(F.col("received_at") > _time(before.last_received), _time(before.max_event)).otherwise(
        _time(before.max_before))
    watermark = F.greatest(F.col("_prior_max"), earlier) - F.expr(f"INTERVAL {lateness}")
    kept = watermark.isNull() | (F.col("event_time") >= watermark)
    arrival = F.upper(F.col("event_type")).isin("TRANSFER", "ASSIGN")
    partial = ordered.groupBy(trim_chars(F.col("to_location")).alias("to_location"),
                              F.to_date("event_time").alias("day")).agg(
        count_where(kept & arrival).alias("arrivals"), count_where(kept).alias("events"),
        F.max("received_at").alias("last_received"), F.max_by("_prior_max", "received_at").alias("max_before"),
        F.max("event_time").alias("max_event")).persist(StorageLevel.MEMORY_AND_DISK)
    last, prior, largest = partial.agg(*[F.unix_micros(c) for c in (
        F.max("last_received"), F.max_by("max_before", "last_received"), F.max("max_event"))]).first()
    known = before.max_before if last == before.last_received else before.max_event
    return partial, before if last is None else FeedProgress(
        _latest(last, before.last_received), _latest(known, prior), _latest(before.max_event, largest))


def stream_daily_moves_by_site(spark: SparkSession, source: str, out_base: str, checkpoint: str,
                               max_files: int | None = None, lateness: str = "7 days") -> DataFrame:
    """Daily arrivals per site from the feed, accepting events up to ``lateness`` late.

    Redelivered events are dropped by a stateful de-duplication on event_id.
    Only days that can still change are carried from batch to batch, in the table
    ``open_days``.  Once the watermark has passed a day's end, its counts are final
    and are written to ``closed_days``, once.  What a micro-batch writes is named by
    its batch id, so a replayed batch replaces its own output and restarts never
    double count.  The result has all days, closed or open.
    """
    reader = spark.readStream.schema(schemas.DEVICE_MOVES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    events = reader.parquet(source).dropDuplicates(["event_id"])
    after: dict[int, tuple[FeedProgress, list[str]]] = {}  # the last batch's progress and its open days

    def state_before(batch_id: int) -> tuple[FeedProgress, list[str]]:
        if batch_id - 1 in after:
            return after[batch_id - 1]
        done = [part for part, _ in current_parts(spark, out_base, "progress") if part < batch_id]
        if not done:
            return FeedProgress(), []
        row = read_parts(spark, out_base, "progress", PROGRESS_SCHEMA, done[-1:]).first()
        return FeedProgress(*row), [path for part, path in current_parts(spark, out_base, "open_days") if part == done[-1]]

    def process(batch: DataFrame, batch_id: int) -> None:
        # The batch feeds the size check, the order statistics and the counts;
        # keeping it on the executors runs the de-duplication and the source
        # read once per batch instead of once for each.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        before, open_paths = state_before(batch_id)
        partial, progress = daily_moves_partial(batch, before, lateness)
        counts = partial.filter("events > 0").select("to_location", "day", "arrivals", "events")
        if open_paths:
            counts = counts.unionByName(spark.read.schema(DAILY_SCHEMA).parquet(*open_paths))
        counts = counts.groupBy("to_location", "day").agg(F.sum("arrivals").alias("arrivals"), F.sum("events").alias("events"))
        ended = F.date_add("day", 1).cast("timestamp") <= _time(progress.max_event) - F.expr(f"INTERVAL {lateness}")
        ended = F.coalesce(ended, F.lit(False))
        write_table(counts.filter(ended), out_base, "closed_days", part=batch_id)
        path = write_table(counts.filter(~ended), out_base, "open_days", part=batch_id)
        write_table(spark.createDataFrame([progress], PROGRESS_SCHEMA), out_base, "progress", part=batch_id)
        after.clear()
        after[batch_id] = progress, [path]
        partial.unpersist()
        batch.unpersist()

    _run(events.writeStream.foreachBatch(process), checkpoint, max_files)
    last = [part for part, _ in current_parts(spark, out_base, "progress")][-1:]
    return closed_days(spark, out_base).unionByName(read_parts(spark, out_base, "open_days", DAILY_SCHEMA, last))


def closed_days(spark: SparkSession, out_base: str) -> DataFrame:
    """The final counts of all days that the watermark has passed."""
    return read_parts(spark, out_base, "closed_days", DAILY_SCHEMA)
