"""Approximate answers, samples, clusters and models, checked against
brute-force computations on the same rows."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from devicecensus import catalog
from devicecensus.operators.graph import connected_components
from devicecensus.plans import clusters, estimates, prepare
from devicecensus.plans import reference_sql as ref
from devicecensus.sources.tables import read_raw, read_sources

from .conftest import assert_same_rows, duck_over


def test_top_models_matches_reference_sql(spark, sf001):
    assert_same_rows(catalog.approx_top_models(spark, sf001), duck_over(sf001), ref.APPROX_TOP_MODELS)


def test_distinct_serial_estimates_within_bounds(spark, sf001):
    got = {r["school_name"]: r["est_serials"] for r in catalog.approx_distinct_serials_per_site(spark, sf001).collect()}
    exact = duck_over(sf001).execute(r"""
        SELECT n, count(DISTINCT s) FROM (
          SELECT upper(trim(serial, ' ' || chr(9))) AS s,
                 replace(replace(replace(replace(lower(trim(location_name, ' ' || chr(9))), ' es', ' elementary school'),
                   ' ms', ' middle school'), ' hs', ' high school'), ' ec', ' education campus') AS n0,
                 CASE WHEN n0 IN ('bilingual school-oyster campus', 'bilingual school- adams campus')
                      THEN 'oyster-adams bilingual school' ELSE n0 END AS n
          FROM devices) WHERE s IS NOT NULL AND s <> '' GROUP BY n""").fetchall()
    exact = dict(exact)
    assert set(got) == set(exact)
    errors = [abs(got[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_percentiles_are_ranked_values_of_the_group(spark, sf001):
    inv = prepare.build_inventory(read_sources(spark, sf001))
    got = estimates.approx_ship_date_percentiles(inv).collect()
    dated = inv.filter(F.col("ship_date").isNotNull()).select("asset_group", "ship_date").collect()
    by_group = defaultdict(list)
    for r in dated:
        by_group[r["asset_group"]].append(r["ship_date"])
    for row in got:
        values = sorted(by_group[row["asset_group"]])
        n = len(values)
        assert row["n"] == n
        previous = None
        for q, name in zip(estimates.PERCENTILES, ["p10", "p25", "p50", "p75", "p90"]):
            v = row[name]
            assert v in values
            lo, hi = values.index(v), n - 1 - values[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 1 + 0.01 * n
            assert previous is None or previous <= v
            previous = v


def test_audit_sample_is_reproducible_and_sized(spark, sf001):
    inv = prepare.build_inventory(read_sources(spark, sf001))
    first = estimates.audit_sample(inv)
    again = estimates.audit_sample(inv.repartition(3))
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0
    sizes = dict(first.groupBy("school_name").count().collect())
    for school, n in inv.groupBy("school_name").count().collect():
        k = sizes.get(school, 0)
        assert abs(k - 0.05 * n) <= 4 * (0.0475 * n) ** 0.5 + 1


def test_components_on_a_chain_and_a_star(spark):
    # made-up graph: a 40-vertex chain, a star, and one isolated vertex
    chain = [(f"c{i:02d}", f"c{i + 1:02d}") for i in range(39)]
    star = [("hub", f"leaf{i}") for i in range(10)]
    edges = spark.createDataFrame(chain + star + [("lonely", "lonely")], "src string, dst string")
    comp = dict(connected_components(edges).collect())
    assert {comp[f"c{i:02d}"] for i in range(40)} == {"c00"}
    assert {comp[f"leaf{i}"] for i in range(10)} | {comp["hub"]} == {"hub"}
    assert comp["lonely"] == "lonely"


def test_components_of_a_long_path_in_random_order(spark):
    # made-up graph: the worst case for passing the smallest label from neighbour to neighbour
    names = [f"v{i:04d}" for i in range(1000)]
    order = random.Random(5).sample(names, len(names))
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src string, dst string")
    comp = dict(connected_components(edges).collect())
    assert comp == dict.fromkeys(names, "v0000")


def _union_find_clusters(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for serial, tag, _ in rows:
        keys = [k for k in (("s", serial), ("t", tag)) if k[1]]
        for k in keys:
            find(k)
        if len(keys) == 2:
            parent[find(keys[0])] = find(keys[1])
    groups = defaultdict(list)
    for serial, tag, site in rows:
        key = ("s", serial) if serial else (("t", tag) if tag else None)
        if key:
            groups[find(key)].append((serial, tag, site))
    out = Counter()
    for members in groups.values():
        if len(members) >= 2:
            serials = {m[0] for m in members if m[0]}
            out[(min(serials) if serials else None, len(members), len(serials),
                 len({m[1] for m in members if m[1]}), len({m[2] for m in members if m[2] is not None}))] += 1
    return out


def test_duplicate_clusters_match_union_find(spark, odd_dir):
    raw = read_raw(spark, odd_dir, "devices")
    rows = [(((r[0] or "").strip(" \t").upper()) or None, ((r[1] or "").strip(" \t")) or None,
             r[2].strip(" \t") if r[2] is not None else None)
            for r in raw.select("serial", "asset_tag", "location_name").collect()]
    want = _union_find_clusters(rows)
    got = Counter(tuple(r) for r in clusters.duplicate_device_clusters(raw).collect())
    assert got == want


def _levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_fuzzy_groups_match_pairwise_distances(spark, sf001):
    got = catalog.fuzzy_school_name_groups(spark, sf001).collect()
    norms = sorted({r["norm"] for r in got if r["norm"] is not None})
    parent = {n: n for n in norms}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(norms):
        for b in norms[i + 1:]:
            if abs(len(a) - len(b)) <= 2 and _levenshtein(a, b) <= 2:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(set)
    for n in norms:
        members[find(n)].add(n)
    for r in got:
        group = members[find(r["norm"])]
        assert r["group_norm"] == min(group)
        assert r["group_size"] == len(group)


@pytest.mark.parametrize("k", [3])
def test_segments_cover_every_scorecard_school(spark, sf001, k):
    seg = catalog.school_segments(spark, sf001)
    card = catalog.school_scorecard(spark, sf001)
    assert seg.count() == card.count()
    assert seg.select("segment").distinct().count() <= 4
