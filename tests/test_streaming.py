"""Streaming jobs: equal to their batch definitions, whatever the file split,
and neither losing nor repeating rows across a stop and restart."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from devicecensus import catalog
from devicecensus.plans import reference_sql as ref
from devicecensus.sources.store import current_parts
from devicecensus.sources.tables import read_raw
from devicecensus.streaming import jobs as streaming

from .conftest import assert_same_rows, duck_over, normalized

CASES = [
    ("stream_devices_ingest", ref.STREAM_DEVICES_INGEST),
    ("stream_moves_dedup", ref.STREAM_MOVES_DEDUP),
    ("stream_site_device_counts", ref.STREAM_SITE_DEVICE_COUNTS),
    ("stream_daily_moves_by_site", ref.STREAM_DAILY_MOVES_BY_SITE),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_matches_reference_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(catalog, name)(spark, sf001), duck_over(sf001), sql)


def _landing(spark, df, order_col, pieces):
    """Write ``df`` as ``pieces`` files in ``order_col`` order; return the file folders."""
    root = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    # a test-sized global ordering to cut the input into arrival pieces
    ranked = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(order_col)))
    folders = []
    for p in range(1, pieces + 1):
        folder = f"{root}/staged/piece={p:03d}"
        ranked.filter(F.col("_piece") == p).drop("_piece").coalesce(1).write.parquet(folder)
        folders.append(folder)
    return root, folders


def _arrive(root, folders):
    """Move staged files into the landing folder, as an upstream drop would."""
    os.makedirs(f"{root}/landing", exist_ok=True)
    for folder in folders:
        for f in glob.glob(f"{folder}/*.parquet"):
            os.rename(f, f"{root}/landing/{os.path.basename(folder)}-{os.path.basename(f)}")


def test_device_ingest_survives_restart(spark, odd_dir):
    devices = read_raw(spark, odd_dir, "devices")
    root, folders = _landing(spark, devices, "serial", 4)
    out, cp = f"{root}/out", f"{root}/cp"
    _arrive(root, folders[:2])
    streaming.stream_devices_ingest(spark, f"{root}/landing", out, cp, max_files=1)
    _arrive(root, folders[2:])
    got = streaming.stream_devices_ingest(spark, f"{root}/landing", out, cp, max_files=1)
    want = duck_over(odd_dir).execute(ref.STREAM_DEVICES_INGEST).fetchall()
    assert normalized(got.collect()) == normalized(want)


def test_daily_moves_exact_over_many_batches_and_restart(spark, odd_dir):
    moves = read_raw(spark, odd_dir, "device_moves")
    root, folders = _landing(spark, moves, "received_at", 6)
    out, cp = f"{root}/out", f"{root}/cp"
    _arrive(root, folders[:3])
    streaming.stream_daily_moves_by_site(spark, f"{root}/landing", out, cp, max_files=1)
    _arrive(root, folders[3:])
    got = streaming.stream_daily_moves_by_site(spark, f"{root}/landing", out, cp, max_files=1)
    want = duck_over(odd_dir).execute(ref.STREAM_DAILY_MOVES_BY_SITE).fetchall()
    assert normalized(got.collect()) == normalized(want)
    # Days that ended a week before the latest event are final; each was written once.
    final = moves.selectExpr("to_date(max(event_time) - INTERVAL 7 DAYS)").first()[0]
    closed = streaming.closed_days(spark, out).collect()
    assert normalized(closed) == normalized([row for row in want if row[1] < final])
    assert len(current_parts(spark, out, "closed_days")) == 6


def test_rows_received_in_the_same_instant_do_not_see_each_other(spark, tmp_path):
    moves = [(1, "2018-03-01", "2018-03-01"), (2, "2018-03-20", "2018-03-21"), (3, "2018-03-02", "2018-03-21"),
             (4, "2018-03-03", "2018-03-22")]
    for event_id, happened, received in moves:  # a file, and so a batch, for each event
        spark.createDataFrame([(event_id, happened, received)], "event_id long, h string, r string").selectExpr(
            "event_id", "'A1' AS serial", "'ASSIGN' AS event_type", "string(NULL) AS from_location", "'OAK ES' AS to_location",
            "string(NULL) AS to_room", "CAST(h AS timestamp) AS event_time", "CAST(r AS timestamp) AS received_at",
            "'scanner' AS source_system", "string(NULL) AS note").coalesce(1).write.parquet(f"{tmp_path}/staged/{event_id}")
        _arrive(str(tmp_path), [f"{tmp_path}/staged/{event_id}"])
        got = streaming.stream_daily_moves_by_site(spark, f"{tmp_path}/landing", f"{tmp_path}/out", f"{tmp_path}/cp")
    assert sorted(str(r["day"]) for r in got.collect()) == ["2018-03-01", "2018-03-02", "2018-03-20"]


def test_rows_without_an_order_value_count_as_earliest(spark):
    # made-up rows: repeated order values, and one without any
    rows = [(None, 50), (10, 3), (10, 60), (3_600, 70), (3_700, 1), (9_000, None), (9_001, 2)]
    df = spark.createDataFrame(rows, "o long, v long").selectExpr("timestamp_seconds(o) AS o", "v")
    for max_rows in (1_000_000, 0):
        found = streaming.prior_max_by_order(df, "o", "v", max_rows).selectExpr("unix_seconds(o)", "v", "_prior_max")
        assert {tuple(r) for r in found.collect()} == {
            (None, 50, None), (10, 3, 50), (10, 60, 50), (3_600, 70, 60), (3_700, 1, 70), (9_000, None, 70), (9_001, 2, 70)}


def test_a_batch_is_ordered_and_counted_once(spark):
    # made-up events: the third is too late, the last one has no time of receipt
    events = spark.createDataFrame([
        ("A ", "transfer", "2018-01-20 08:00:00", "2018-01-20 09:00:00"), ("A", "REPAIR", "2018-01-20 10:00:00", "2018-01-21 09:00:00"),
        ("B", "ASSIGN", "2018-01-02 08:00:00", "2018-01-21 09:00:00"), ("A", None, "2018-01-20 07:00:00", None)],
        "to_location string, event_type string, event_time string, received_at string").selectExpr(
            "to_location", "event_type", "timestamp(event_time) AS event_time", "timestamp(received_at) AS received_at")
    found, progress = streaming.daily_moves_partial(events, streaming.FeedProgress())
    assert found.is_cached  # what is written from the counts doesn't order the events again
    assert {(r["to_location"], str(r["day"]), r["arrivals"], r["events"]) for r in found.collect()} == {
        ("A", "2018-01-20", 1, 3), ("B", "2018-01-02", 0, 0)}
    found.unpersist()
    micros = [r[0] for r in spark.sql("""SELECT unix_micros(timestamp(t)) FROM VALUES
        ('2018-01-21 09:00:00'), ('2018-01-20 08:00:00'), ('2018-01-20 10:00:00') AS v(t)""").collect()]
    assert progress == streaming.FeedProgress(*micros)


def test_site_counts_survive_restart(spark, sf001):
    devices = read_raw(spark, sf001, "devices")
    root, folders = _landing(spark, devices, "location_name", 3)
    out, cp = f"{root}/out", f"{root}/cp"
    _arrive(root, folders[:1])
    streaming.stream_site_device_counts(spark, f"{root}/landing", out, cp, max_files=1)
    _arrive(root, folders[1:])
    got = streaming.stream_site_device_counts(spark, f"{root}/landing", out, cp, max_files=1)
    want = duck_over(sf001).execute(ref.STREAM_SITE_DEVICE_COUNTS).fetchall()
    assert normalized(got.collect()) == normalized(want)
