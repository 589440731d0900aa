"""Previous and next row within a key, checked against a plain sort in Python."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from devicecensus.operators.sequences import neighbour_within_key


def _rows():
    rng = random.Random(7)
    start = datetime(2018, 3, 1)
    rows, event_id = [], 0
    # One hot key spread over many hours, a key inside one hour, a key with
    # a single row, and values that are NULL on some rows.
    for key, n, span_h in [("HOT", 400, 30), ("ONE-HOUR", 20, 0), ("SINGLE", 1, 0), ("", 35, 5)]:
        for _ in range(n):
            event_id += 1
            t = start + timedelta(minutes=rng.randrange(0, span_h * 60 + 59))
            value = None if rng.random() < 0.1 else rng.choice(["a", "b", "c"])
            rows.append((key, t, event_id, value))
    return rows


def _expected(rows, direction):
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    out = {}
    for key, group in by_key.items():
        group.sort(key=lambda r: (r[1], r[2]))
        for i, r in enumerate(group):
            j = i - 1 if direction == "previous" else i + 1
            has = 0 <= j < len(group)
            out[r[2]] = (group[j][3] if has else None, has)
    return out


def test_previous_and_next_match_a_sort(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, t timestamp, id bigint, v string")
    hour = F.date_trunc("hour", F.col("t"))
    for direction in ["previous", "next"]:
        got = neighbour_within_key(df, "k", ["t", "id"], hour, "v", "nb", direction=direction)
        result = {r["id"]: (r["nb"], r["_has_nb"]) for r in got.collect()}
        assert len(result) == len(rows)
        assert result == _expected(rows, direction)
