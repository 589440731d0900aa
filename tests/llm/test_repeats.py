import random

import pytest

from devicecensus.llm import repeats
from devicecensus.llm.repeats import remove_repeats


def _plain(texts, length):
    """Removed byte positions per document, by looking at every string in order."""
    seen, removed = set(), {}
    for i, text in enumerate(texts):
        data, gone = (text or "").encode(), set()
        for at in range(len(data) - length + 1):
            string = data[at:at + length]
            if string in seen:
                gone.update(range(at, at + length))
            seen.add(string)
        removed[i] = gone
    return removed


@pytest.mark.parametrize(("seed", "split_above"), [(1, 50_000), (2, 50_000), (3, 3)])
def test_matches_brute_force(spark, seed, split_above):
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in ("the", "é", "ü", "on", "x") for b in ("", "r", "ing", "ß")]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    passages = [prose(rng.randint(15, 60)) for _ in range(8)]
    texts = [None, "", "short", "a" * 99, "a" * 100, "a" * 101, "b" * 5000, "ab" * 300, passages[0], passages[0]]
    for _ in range(60):
        pieces = [prose(rng.randint(0, 30))]
        for _ in range(rng.randint(0, 3)):
            pieces += [rng.choice(passages + [" ".join([rng.choice(words)] * 60)]), prose(rng.randint(0, 3))]
        text = " ".join(pieces)
        texts += [text] * rng.choice([1, 1, 1, 3])
        if len(text) > 300 and rng.random() < 0.3:
            at = rng.randrange(len(text))
            texts.append(text[:at] + "Z" + text[at + 1:])
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "7 AS `id`")
    got = {r["doc_id"]: r for r in remove_repeats(docs, split_above=split_above).collect()}
    assert len(got) == len(texts)
    for i, gone in _plain(texts, 100).items():
        spans = got[i]["removed_spans"]
        assert {p for a, b in zip(spans[::2], spans[1::2]) for p in range(a, b)} == gone, (i, texts[i])
        assert all(b < a for b, a in zip(spans[1::2], spans[2::2]))
        data = (texts[i] or "").encode()
        assert got[i]["kept_bytes"] == bytes(c for p, c in enumerate(data) if p not in gone)
        assert got[i]["id"] == 7


def test_rows_without_id_and_empty_table(spark):
    text = " ".join(map(str, range(100)))
    docs = spark.createDataFrame([(None, text), (2, text), (3, text)], "doc_id long, text string")
    kept = {r["doc_id"]: len(r["kept_bytes"]) for r in remove_repeats(docs).collect()}
    assert kept == {None: len(text), 2: len(text), 3: 0}
    assert remove_repeats(docs.limit(0)).collect() == []


@pytest.fixture
def compared(monkeypatch):
    """The rows that buckets are filled with, once ``remove_repeats`` was called."""
    found, settle = [], repeats._later_strings
    monkeypatch.setattr(repeats, "_later_strings", lambda shared, *args: found.append(shared) or settle(shared, *args))
    return found


def test_widely_shared_passage_does_not_fill_a_bucket(spark, compared):
    passage = " ".join(map(str, range(1000)))
    docs = spark.createDataFrame([(i, f"{i * 7919} {passage}") for i in range(400)], "doc_id long, text string")
    removed = remove_repeats(docs.repartition(4)).selectExpr("sum(size(removed_spans)) / 2").first()[0]
    assert removed == 399
    assert max(r["count"] for r in compared[0].filter("bytes IS NULL").groupBy("bucket").count().collect()) < 40


def test_long_runs_are_split_by_their_bytes(spark, compared):
    texts = ["ab" * (5000 + i) for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r["doc_id"]: len(r["kept_bytes"]) for r in remove_repeats(docs, split_above=1000).collect()}
    assert kept == {i: len(text) - len(gone) for (i, gone), text in zip(_plain(texts, 100).items(), texts)}
    sent = compared[0].groupBy("bucket").agg({"bytes": "count"}).selectExpr("max(`count(bytes)`)").first()[0]
    assert sent == 0


def test_bytes_and_their_complement_differ(spark):
    rng = random.Random(9)
    texts = [bytes(rng.randrange(256) for _ in range(140)) for _ in range(20)]
    texts += [bytes(255 - b for b in text) for text in texts] + [text[::-1] for text in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text binary")
    assert {r["doc_id"]: r["kept_bytes"] for r in remove_repeats(docs).collect()} == dict(enumerate(texts))


def test_the_two_keys_are_independent():
    strings = repeats.Strings([bytes(range(250)) * 3], 100, 24)
    keys = [strings.key(strings.places()[:250], seed) for seed in (0, 1)]
    assert all(len(set(key.tolist())) == 250 for key in keys)
    assert not set((keys[0] ^ keys[1]).tolist()) & {0} and len(set((keys[0] ^ keys[1]).tolist())) == 250
