import itertools
import random
import re

import numpy as np

from devicecensus.llm.quality import (
    N_FEATURES, LineModel, fit_line_model, judge_quality, repeated_words, train_line_model)


def test_counts_match_brute_force(spark):
    rng = random.Random(8)
    vocabulary = ["the", "of", "é", "x#", "a|b", "$5", "Ünd", "end."]
    texts = [None, "", " ", "\n\n", "one", "a b c\na b c", "a b  c", "x " * 50_000]
    for _ in range(80):
        lines = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 9))) for _ in range(rng.randint(1, 25))]
        texts.append(rng.choice(["\n", "\r\n", "\n \n"]).join(lines))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS kept")
    model = LineModel(np.ones(N_FEATURES + 1), np.zeros((2, 2)))
    got = {r["doc_id"]: r for r in judge_quality(docs, model).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[j:j + 3]) for j in range(len(words) - 2)]
        many = {w for w, n in zip(*np.unique([" ".join(w) for w in windows], return_counts=True)) if n > 1}
        covered = {j + k for j, w in enumerate(windows) if " ".join(w) in many for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        dups = sum(line in lines[:j] for j, line in enumerate(lines))
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        assert tuple(got[i])[1:7] == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dups, len(covered), failed)
        assert got[i]["kept"] == (not failed)


def test_repeats_with_a_large_vocabulary():
    words = [str(i).encode() for i in range((1 << 20) + 5)]
    assert repeated_words(words + words[:3]) == 6


def test_viterbi_finds_the_best_of_all_labellings():
    rng = np.random.default_rng(1)
    for _ in range(30):
        model = LineModel(rng.normal(size=N_FEATURES + 1), rng.normal(size=(2, 2)))
        features, table = rng.integers(0, 1 << N_FEATURES, 7).tolist(), model.table()

        def score(labels):
            return sum(table[f] * y for f, y in zip(features, labels)) + sum(
                model.transition[a, b] for a, b in zip(labels, labels[1:]))

        best = max(itertools.product([0, 1], repeat=7), key=score)
        assert model.label(features) == list(best)
    assert model.label([]) == []


def test_fitting_learns_the_features_that_matter():
    rng = np.random.default_rng(2)
    rows = []
    for _ in range(400):
        label = int(rng.random() < 0.7)
        bits = rng.random((rng.integers(1, 12), N_FEATURES)) < 0.3
        bits[:, 4] = rng.random(len(bits)) < (0.1 if label else 0.8)
        rows.append(((bits << np.arange(N_FEATURES)).sum(axis=1).tolist(), label))
    model = fit_line_model(rows[:300])
    right = [round(np.mean(model.label(lines))) == label for lines, label in rows[300:]]
    assert np.mean(right) > 0.85 and model.emission[4] < -1


def test_held_out_verdicts(spark, sf001):
    docs, labels = spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{sf001}/labels.parquet")
    model = train_line_model(docs, labels.filter("doc_id % 2 = 0"))
    judged = judge_quality(docs, model).join(labels.filter("doc_id % 2 = 1"), "doc_id").filter("NOT base_failed")
    rows = judged.select("kept", "quality").collect()
    assert np.mean([kept == bool(quality) for kept, quality in rows]) > 0.95
    assert judge_quality(docs.limit(0), model).collect() == []


def test_the_end_of_long_texts_is_learned_from():
    content, footer = 0b100000010, 0b1000000001  # made-up features of the two kinds of lines
    good = [([content] * 90, 1)] * 20
    bad = [([content] * 45 + [footer] * 45, 0)] * 20
    model = fit_line_model(good + bad)
    assert model.label([content] * 5 + [footer] * 5) == [1] * 5 + [0] * 5
