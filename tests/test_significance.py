"""The estimated chance of a link against all orders of a few schools."""

from itertools import permutations

import pytest

from devicecensus import catalog
from devicecensus.plans.significance import at_risk_link


def ranks(values: list[float]) -> list[float]:
    return [sum(v < x for v in values) + (sum(v == x for v in values) + 1) / 2 for x in values]


def correlation(a: list[float], b: list[float]) -> float:
    n, mean = len(a), (len(a) + 1) / 2
    covariance = sum(x * y for x, y in zip(a, b)) - n * mean ** 2
    return covariance / ((sum(x * x for x in a) - n * mean ** 2) * (sum(y * y for y in b) - n * mean ** 2)) ** 0.5


def test_chance_is_that_over_all_orders(spark):
    need = {"a": 0.1, "b": 0.5, "c": 0.5, "d": 0.7, "e": 0.2, "f": 0.9, "g": 0.4}
    devices = {"laptop": [40, 20, 25, 10, 30, 12, 30], "ipad": [5, 9, 1, 7, 3, 3, 8], "desktop": [4] * 7}
    totals = spark.createDataFrame([(c, key, 100, n) for c, some in devices.items() for key, n in zip(need, some)]
                                   + [("laptop", "unknown", 100, 5)],
                                   "asset_class string, school_key string, students long, devices long")
    at_risk = spark.createDataFrame([*need.items(), ("unknown", None)], "school_key string, at_risk_pct double")
    got = {r["asset_class"]: r for r in at_risk_link(totals, at_risk).collect()}
    assert tuple(got["desktop"])[1:] == (7, None, None)
    for name in ("laptop", "ipad"):
        x, y = ranks(list(need.values())), ranks(devices[name])
        real = correlation(x, y)
        every = [abs(correlation(list(order), y)) >= abs(real) - 1e-9 for order in permutations(x)]
        p = sum(every) / len(every)
        assert got[name]["schools"] == 7 and got[name]["correlation"] == pytest.approx(real)
        assert abs(got[name]["p_value"] - p) < 4 * (p * (1 - p) / 40_000) ** 0.5 + 0.0005


def test_a_seed_gives_the_same_result(spark, sf0001):
    first, again = (sorted(map(tuple, catalog.at_risk_link_significance(spark, sf0001).collect())) for _ in range(2))
    assert first == again and len(first) == 5
