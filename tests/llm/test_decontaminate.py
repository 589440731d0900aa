import random
import re

import pytest

from devicecensus.llm.decontaminate import find_items


def _words(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


@pytest.mark.parametrize("per_block", [7, 100_000])
def test_matches_brute_force(spark, per_block):
    rng = random.Random(4)
    vocabulary = ["the", "of", "A", "é", "x1", "Über", "b", "c"]
    def prose(n):
        return rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, k=n))
    items = [(i, prose(rng.choice([1, 2, 5, 10, 14]))) for i in range(12)]
    items += [(100, None), (101, "..."), (102, items[3][1]), (None, items[4][1]), (11, items[11][1])]
    texts = [None, "", "!", "the", prose(20_000)]
    for _ in range(60):
        parts = [prose(rng.randint(0, 12)), rng.choice(items)[1] or "", prose(rng.randint(0, 12))]
        texts.append(" ".join(parts).upper() if rng.random() < 0.2 else " ".join(parts))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS items")
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {r["doc_id"]: r for r in find_items(docs, table, windows_per_block=per_block).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words, hit, found = _words(text), set(), set()
        for item, item_text in items:
            own = _words(item_text)
            size = min(10, len(own))
            windows = {tuple(own[j:j + size]) for j in range(len(own) - size + 1)} if own else set()
            for j in range(len(words) - size + 1):
                if tuple(words[j:j + size]) in windows:
                    hit.update(range(j, j + size))
                    found.add("" if item is None else str(item))
        spans = got[i]["spans"]
        assert got[i]["n_words"] == len(words)
        assert got[i]["items"] == sorted(found)
        assert got[i]["n_hit"] == len(hit)
        assert [p for a, b in zip(spans[::2], spans[1::2]) for p in range(a, b)] == sorted(hit)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    assert find_items(docs, items.limit(0)).first()["items"] == []
    assert find_items(docs.limit(0), items).collect() == []
