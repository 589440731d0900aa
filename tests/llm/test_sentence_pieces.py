import itertools
import random
from collections import Counter

import numpy as np
import sentencepiece
from pyspark.sql import functions as F

from devicecensus.llm.sentence_pieces import PieceLattice, decode_pieces, default_model, sample_pieces


def test_round_trip_and_reproducible_draws(spark):
    rng = random.Random(2)
    alphabet = ["a", "the", "tion", " ", "  ", "\n", "\t", "é", "ß", "日本", "▁", "😀", "\x00", "<s>", ".", "\r\n"]
    texts = [None, "", " ", "\n", "a", "word " * 60_000, "x" * 5000, "<0x41>"]
    texts += ["".join(rng.choices(alphabet, k=rng.randint(1, 80))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = docs.select("doc_id", sample_pieces("text", "doc_id").alias("ids"))
    first = {r[0]: r[1] for r in encoded.collect()}
    again = docs.repartition(7).select("doc_id", sample_pieces("text", "doc_id").alias("ids"))
    assert first == {r[0]: r[1] for r in again.collect()}
    decoded = dict(encoded.select("doc_id", decode_pieces("ids")).collect())
    assert [decoded[i] for i in range(len(texts))] == [t or "" for t in texts]
    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    assert library.decode(first[5]) == texts[5].rstrip(" ") + " "
    assert docs.limit(0).select(sample_pieces("text", "doc_id")).collect() == []


def test_rows_with_other_keys_get_other_segmentations(spark):
    rows = spark.range(300).select(sample_pieces(F.lit("international"), "id").alias("ids")).collect()
    assert len({tuple(r["ids"]) for r in rows}) > 5


def test_draws_follow_the_distribution_over_segmentations():
    with open(default_model(), "rb") as file:
        lattice = PieceLattice(file.read(), 0.25)
    word, n = " there", 40_000
    weights = {}
    for cuts in itertools.product([False, True], repeat=len(word) - 1):
        edges = [0, *(i + 1 for i, cut in enumerate(cuts) if cut), len(word)]
        parts = [lattice.pieces.get(word[a:b]) for a, b in zip(edges, edges[1:])]
        if all(parts):
            weights[tuple(p[0] for p in parts)] = np.exp(sum(p[1] for p in parts))
    ids, counts = lattice.sample([word[1:]] * n, np.random.default_rng(0).integers(0, 1 << 64, n, np.uint64))
    drawn = Counter(tuple(part.tolist()) for part in np.split(ids, np.cumsum(counts)[:-1]))
    total = sum(weights.values())
    assert set(drawn) <= set(weights)
    for way, weight in weights.items():
        share = weight / total
        assert abs(drawn[way] / n - share) < 5 * (share * (1 - share) / n) ** 0.5 + 1e-4


def test_pieces_cross_any_place_of_a_long_stretch():
    with open(default_model(), "rb") as file:
        lattice = PieceLattice(file.read(), 1.0)
    text = "nation" * 600  # one stretch without a space
    ids, counts = lattice.sample([text] * 200, np.random.default_rng(1).integers(0, 1 << 64, 200, np.uint64))
    crossed = np.zeros(len(text) + 2, bool)
    for part in np.split(ids, np.cumsum(counts)[:-1]):
        ends = np.cumsum([len(lattice.text[i]) for i in part.tolist()])
        assert ends[-1] == len(text) + 1
        inside = np.ones(len(crossed), bool)
        inside[ends] = False
        crossed |= inside
    assert crossed.mean() > 0.995
