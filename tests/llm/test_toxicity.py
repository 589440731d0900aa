import random

import numpy as np
import pytest

from devicecensus.llm.toxicity import THRESHOLD, fit_toxicity, posterior_labels

# All texts here are made up for the tests.
VOCABULARY = [f"word{i}" for i in range(400)]


def _texts(rng, n, slurs):
    rows = []
    for i in range(n):
        toxic = rng.random() < 0.2
        words = rng.choices(VOCABULARY, k=rng.randint(20, 200))
        for _ in range(rng.randint(1, 3) if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(slurs))
        rows.append((i, " ".join(words), int(toxic)))
    return rows


@pytest.mark.parametrize("slurs", [["idiot", "Scum", "worthless"], ["zorp", "Blarg", "quux"]])
def test_held_out_accuracy_with_wrong_labels(spark, slurs):
    rng = random.Random(6)
    rows = _texts(rng, 3000, slurs)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").selectExpr("*", "1 AS label")
    given = [(i, 1 - t if rng.random() < 0.03 else t) for i, _, t in rows if i % 4]
    labels = spark.createDataFrame(given + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    scores = dict(docs.select("doc_id", model.score("text")).collect())
    held_out = [(scores[i] >= THRESHOLD, bool(t)) for i, _, t in rows if i % 4 == 0]
    assert np.mean([a == b for a, b in held_out]) > 0.98


def test_odd_texts_and_no_labels(spark):
    texts = [None, "", "fine " * 200_000, "You idiot", "so you should die now", "fine"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    scores = [s for _, s in sorted(docs.select("doc_id", model.score("text")).collect())]
    assert [s >= THRESHOLD for s in scores] == [False, False, False, True, True, False]
    assert docs.limit(0).select(model.score("text")).collect() == []


def test_voters_correct_wrong_labels_and_copies_do_not_count_twice():
    rng = np.random.default_rng(0)
    truth = rng.random(4000) < 0.3
    votes = np.array([np.where(truth, rng.random(4000) < 0.7, rng.random(4000) < 0.05) for _ in range(6)]).T
    labels = np.where(rng.random(4000) < 0.05, ~truth, truth).astype(int)
    right = ((posterior_labels(votes.astype(float), labels) > 0.5) == truth).mean()
    assert right > (labels == truth).mean() + 0.02
    noisy = np.where(truth, rng.random(4000) < 0.5, rng.random(4000) < 0.3)
    copied = np.column_stack([votes[:, :1], *[noisy] * 30]).astype(float)
    assert ((posterior_labels(copied, labels) > 0.5) == truth).mean() > 0.93
