"""Vector searches against plain versions that compare every pair of rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from devicecensus.llm import hard_negatives, top_k, vectors
from devicecensus.llm.hard_negatives import mine_hard_negatives
from devicecensus.llm.queries import most_similar_vectors
from devicecensus.llm.top_k import top_inner_products

from ..conftest import data_dir

SCHEMA = "vec_id long, embedding array<float>, label int, id string, codes int"


def product(a: list[int], b: list[int]) -> int:
    return sum(x * y for x, y in zip(a, b))


def usable(rows: list[tuple], labelled: bool) -> dict[int, tuple[list[int], int]]:
    """Codes and label by id, for distinct ids."""
    return {i: ([math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
            if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
            and not (labelled and label is None)}


def ranked(codes: dict[int, tuple[list[int], int]], query: int, ids: list[int], k: int) -> list[tuple[int, int]]:
    scores = [(-product(codes[query][0], codes[i][0]), i) for i in ids]
    return [(i, -s) for s, i in sorted(scores)[:k]]


def plain_top(rows: list[tuple], every: int, k: int = 5) -> set[tuple]:
    codes = usable(rows, False)
    return {(q, rank, i, s) for q in codes if q % every == 0
            for rank, (i, s) in enumerate(ranked(codes, q, [i for i in codes if i != q], k), 1)}


def plain_negatives(rows: list[tuple], every: int) -> set[tuple]:
    codes, out = usable(rows, True), set()
    for anchor in (i for i in codes if i % every == 0):
        label = codes[anchor][1]
        others = ranked(codes, anchor, [i for i in codes if codes[i][1] != label], len(codes))
        for positive, target in ranked(codes, anchor, [i for i in codes if codes[i][1] == label and i != anchor], 5):
            hard = [(i, s) for i, s in others if 50 * target <= 100 * s <= 95 * target][:3]
            out |= {(anchor, positive, rank, i, target, s) for rank, (i, s) in enumerate(hard, 1)}
    return out


def made_up(n: int = 300) -> list[tuple]:
    """Vectors with copies, ties and unusable ones."""
    draw = random.Random(4)
    copy = [draw.gauss(0, 1) for _ in range(6)]
    rows = [(i, copy if i % 3 == 0 else [round(draw.gauss(0, 1), 1) for _ in range(6)], draw.choice([0, 1, 2, None]),
             "x", 1) for i in range(n)]
    odd = [None, [], [0.0] * 6, [1.0, 2.0], [1.0] * 9, [math.nan] * 6, [math.inf] + [0.0] * 5, [1.0, None] + [0.0] * 4,
           [1e4] * 6, [-1e4] * 6]
    return rows + [(n + 10 * i, vector, i % 3, None, None) for i, vector in enumerate(odd)] + [(None, copy, 1, "", 2)]


def test_odd_vectors_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(top_k, "ROWS_PER_INDEX", 70)
    monkeypatch.setattr(vectors.search_blocks, "__defaults__", (70, 9))
    rows = made_up()
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    table = table.unionByName(table)  # repeated rows count once
    found = [tuple(r) for r in top_inner_products(table, F.col("vec_id") % 10 == 0).collect()]
    assert set(found) == plain_top(rows, 10) and len(found) == len(set(found))
    found = [tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert set(found) == plain_negatives(rows, 10) and len(found) == len(set(found)) > 100


@pytest.fixture
def separate_partitions(spark):
    """Small shuffles keep all their partitions, as large ones do."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_top_products_over_many_partitions(spark, monkeypatch, separate_partitions):
    monkeypatch.setattr(top_k, "ROWS_PER_INDEX", 70)
    rows = made_up()
    found = top_inner_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in found} == plain_top(rows, 10)


def test_hard_negatives_over_many_partitions(spark, monkeypatch, separate_partitions):
    monkeypatch.setattr(vectors.search_blocks, "__defaults__", (70, 9))
    rows = made_up()
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in found} == plain_negatives(rows, 10)


def test_hard_negatives_of_large_vectors(spark):
    rows = [(i, [x * 2.0**22, 1.0], label, "", 0) for i, x, label in [(0, 2, 1), (1, 1, 1), (2, 0.75, 2), (3, 0.25, 2)]]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert {tuple(r) for r in found} == plain_negatives(rows, 100) and len(found) == 1


def test_few_rows_or_none(spark):
    table = spark.createDataFrame([(0, [1.0], 1, "", 0), (1, [0.5], 1, "", 0)], SCHEMA)
    assert [tuple(r) for r in top_inner_products(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 256 * 128)]
    assert mine_hard_negatives(table, F.col("vec_id") == 0).collect() == []
    for some in (table.limit(0), table.limit(1)):
        assert top_inner_products(some, F.col("vec_id") == 0).collect() == []
        assert mine_hard_negatives(some, F.col("vec_id") == 0).collect() == []


@pytest.mark.parametrize("size", [1, 200, 10**6, 10**9])
def test_packed_products_are_exact(size):
    draw = random.Random(size)
    rows = [[draw.randint(-size, size) for _ in range(7)] for _ in range(50)]
    got = [scores.tolist() for scores in hard_negatives.packed_products(*map(hard_negatives.np.array, (rows[:40], rows)))]
    assert got == [[product(a, b) for b in rows] for a in rows[:40]]


def test_whole_table(spark):
    folder = data_dir("sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    assert {tuple(r) for r in most_similar_vectors(spark, folder).collect()} == plain_top(rows, 50)
