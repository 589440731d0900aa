"""The event feed queries agree with their reference SQL; merges are
independent of batching and idempotent."""

import pytest
from pyspark.sql import functions as F

from devicecensus import catalog
from devicecensus.plans import events, merges
from devicecensus.plans import reference_sql as ref
from devicecensus.sources.store import current_parts, read_parts
from devicecensus.sources.tables import read_devices, read_raw

from .conftest import assert_same_rows, duck_over

CASES = [
    ("late_event_report", ref.LATE_EVENT_REPORT),
    ("site_transfer_matrix", ref.SITE_TRANSFER_MATRIX),
    ("site_counts_as_of", ref.SITE_COUNTS_AS_OF),
    ("merge_device_locations", ref.MERGE_DEVICE_LOCATIONS),
    ("device_location_history", ref.DEVICE_LOCATION_HISTORY),
    ("coverage_excluding_retired", ref.COVERAGE_EXCLUDING_RETIRED),
    ("merge_vendor_lookups", ref.MERGE_VENDOR_LOOKUPS),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_event_query_matches_reference_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(catalog, name)(spark, sf001), duck_over(sf001), sql)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_location_merge_ignores_batch_order_and_replays(spark, sf001):
    moves = read_raw(spark, sf001, "device_moves")
    late_first = [moves.filter(F.month("received_at") % 2 == 0), moves.filter(F.month("received_at") % 2 == 1)]
    state = None
    for batch in reversed(late_first):
        state = events.merge_current_locations(state, batch)
    replayed = events.merge_current_locations(state, late_first[0])
    single = events.current_locations(events.device_events(moves))
    assert _same(state, single)
    assert _same(replayed, single)


def test_inventory_merge_is_idempotent_and_newest_audit_wins(spark, sf001):
    with_serial, _ = merges.split_export(read_devices(spark, sf001))
    once = merges.merge_inventory_export(None, with_serial)
    twice = merges.merge_inventory_export(once, with_serial)
    assert _same(once, twice)
    newest = with_serial.groupBy("serial").agg(F.max("last_audit").alias("last_audit"))
    assert _same(once.select("serial", "last_audit"), newest)


def test_history_merge_equals_single_pass(spark, sf001):
    moves = read_raw(spark, sf001, "device_moves")
    merged = catalog.device_location_history(spark, sf001)
    single = events.location_history(events.device_events(moves))
    assert _same(merged, single)


def test_history_reads_each_batch_of_the_feed_once(spark, odd_dir, monkeypatch):
    merge, kept = merges.merge_batch, []

    def noted(*args):
        kept.append(args[4])
        assert args[4].is_cached
        return merge(*args)

    monkeypatch.setattr(merges, "merge_batch", noted)
    assert_same_rows(catalog.device_location_history(spark, odd_dir), duck_over(odd_dir), ref.DEVICE_LOCATION_HISTORY)
    assert kept and not any(batch.is_cached for batch in kept)


def test_history_of_busy_serials(spark, sf0001):
    found = events.device_events(read_raw(spark, sf0001, "device_moves"))
    for busy_events in (0, 3):
        assert _same(events.location_history(found), events.location_history(found, busy_events))


def test_history_shuffles_events_once(spark, sf0001):
    stored = read_raw(spark, sf0001, "device_moves").select("serial", "to_location", "event_time", "event_id")
    plan = events.location_history(stored.filter("serial IS NOT NULL"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_a_batch_rewrites_only_its_parts(spark, sf0001, tmp_path):
    moves = read_raw(spark, sf0001, "device_moves").filter("serial IS NOT NULL")
    serial, base = events.device_serial(F.col("serial")), str(tmp_path)

    def merge(batch):
        return merges.merge_batch(spark, base, "t", events.LOCATION_SCHEMA, batch, serial, "serial",
                                  events.merge_current_locations, parts=16)

    assert merge(moves) == list(range(16))
    before = dict(current_parts(spark, base, "t"))
    one = moves.orderBy(F.desc("event_time")).limit(1).withColumn("to_location", F.lit("ELM MS"))
    one = one.selectExpr("* EXCEPT (event_id)", "event_id + 1000000000 AS event_id").select(moves.columns)
    changed = merge(one)
    after = dict(current_parts(spark, base, "t"))
    assert len(changed) == 1 and {p for p in after if after[p] != before[p]} == set(changed)
    table = read_parts(spark, base, "t", events.LOCATION_SCHEMA)
    assert _same(table, events.current_locations(events.device_events(moves.unionByName(one))))


def test_time_batches_are_ranges_that_reach_the_scan(spark, sf0001):
    moves = read_raw(spark, sf0001, "device_moves")
    batches = list(merges.time_batches(moves, "received_at", 3))
    assert len(batches) > 3 and sum(b.count() for b in batches) == moves.count()
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    plan = batches[1]._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(received_at" in plan and "LessThan(received_at" in plan
    odd = spark.createDataFrame([(None,), ("2018-12-31 23:59:59",), ("2019-01-01 00:00:00",)], "t string").selectExpr(
        "CAST(t AS timestamp) AS t")
    assert [b.count() for b in merges.time_batches(odd, "t", 1)] == [1, 1, 1]
    assert list(merges.time_batches(odd.limit(0), "t", 1)) == []


def test_delay_counts_elapsed_seconds(spark):
    moves = spark.sql("""SELECT 1L AS event_id, 'scanner' AS source_system, TIMESTAMP '2018-01-05 10:00:00.9' AS event_time,
                                TIMESTAMP '2018-01-06 10:00:01.1' AS received_at""")
    assert tuple(events.late_event_report(moves).first())[2:] == (1, 1, 0, 86400)
