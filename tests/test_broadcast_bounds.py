"""Broadcast sides are checked against both a row bound and a size bound."""

from devicecensus.operators.relational import broadcast_fits, checked_broadcast


def test_row_and_byte_bounds(spark):
    short = spark.createDataFrame([(i, "ab") for i in range(50)], "k int, v string")
    long_text = spark.createDataFrame([(i, "x" * 1000) for i in range(50)], "k int, v string")
    empty = spark.createDataFrame([], "k int, v string")
    nulls = spark.createDataFrame([(1, None), (None, None)], "k int, v string")
    fits = broadcast_fits({"short": short, "long": long_text, "empty": empty, "nulls": nulls},
                          max_rows=100, max_bytes=10_000)
    # 50 short rows are about 50 * (16 + 8 + 2) bytes; 50 long rows about 50 KB.
    assert fits == {"short": True, "long": False, "empty": True, "nulls": True}
    assert broadcast_fits({"short": short}, max_rows=49)["short"] is False


def test_checked_broadcast_applies_both_bounds(spark):
    short = spark.createDataFrame([(i, "ab") for i in range(50)], "k int, v string")
    long_text = spark.createDataFrame([(i, "x" * 1000) for i in range(50)], "k int, v string")
    assert checked_broadcast(short, max_rows=100, max_bytes=10_000)[1] is True
    assert checked_broadcast(long_text, max_rows=100, max_bytes=10_000)[1] is False
    assert checked_broadcast(short, max_rows=10, max_bytes=10_000)[1] is False
