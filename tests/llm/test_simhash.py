import random

import numpy as np
import pytest
import xxhash

from devicecensus.llm.simhash import fingerprint, near_duplicate_groups, near_links
from devicecensus.operators.graph import connected_components


def _plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    if not words:
        return 0
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _plain_groups(values, max_bits):
    parent = list(range(len(values)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= max_bits:
                low, high = sorted([find(i), find(j)])
                parent[high] = low
    return [find(i) for i in range(len(values))]


def test_groups_match_brute_force(spark):
    rng = random.Random(1)
    vocabulary = [f"Wort{i}é" for i in range(300)]
    texts = [None, "", " \n\t", "one", "One two", "one two", "a b c", "word " * 30_000]
    for _ in range(30):
        base = rng.choices(vocabulary, k=400)
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(400)] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr(
        "*", "'x' AS fingerprint", "0 AS component_id")
    got = {r["doc_id"]: r for r in near_duplicate_groups(docs).collect()}
    values = [_plain_fingerprint(t) for t in texts]
    assert [got[i]["fingerprint"] for i in range(len(texts))] == [f"{v:016x}" for v in values]
    want = _plain_groups(values, 3)
    assert [got[i]["component_id"] for i in range(len(texts))] == want
    assert len(set(want)) < len(set(values))


@pytest.mark.parametrize("split_above", [4, 100_000])
def test_large_families_are_linked_whole(spark, split_above):
    rng = np.random.default_rng(2)
    bases = rng.integers(0, 1 << 64, 20, np.uint64)
    family = {int(b) for b in bases}
    for _ in range(900):  # random walks of one to three bits, and some jumps of four
        value = int(rng.choice(np.array(list(family), np.uint64)))
        for bit in rng.choice(64, rng.integers(1, 5), replace=False):
            value ^= 1 << int(bit)
        family.add(value)
    values = sorted(family)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    distinct = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    component = dict(connected_components(near_links(distinct, 3, split_above)).collect())
    plain = _plain_groups(values, 3)
    groups = {}
    for value, group in zip(signed, plain):
        groups.setdefault(group, set()).add(component.get(value, ("alone", value)))
    assert all(len(names) == 1 for names in groups.values())
    assert len(set.union(*groups.values())) == len(groups)


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_long_text_in_pieces(monkeypatch):
    text = " ".join(str(i % 97) for i in range(1000)).encode()
    whole = fingerprint(text)
    monkeypatch.setattr("devicecensus.llm.simhash._SHINGLES_AT_ONCE", 7)
    assert fingerprint(text) == whole
