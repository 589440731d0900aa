"""Toxicity scores from weak supervision.

Many cheap voters look at each labelled text: a lexicon of insults, hostile
phrases, and words and word beginnings that the labelled rows themselves show to
go with toxicity (beginnings find insults in languages that inflect them).
The given label is one more voter, right most of the time.  A generative model
estimates how often each voter fires on toxic and on clean texts, without
taking any one of them as the truth, and how far voters repeat each other:
a voter's evidence is divided among those that fire together with it.  Its
posterior labels train a linear classifier, which then scores every text.

Only the fitting uses a bounded sample of labelled rows.  Its word counts and
votes are made by Spark tasks; the driver gets the most telling words and one
row of bits for each sampled text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devicecensus.llm.arrow import map_batches, releasing, utf8, words_of

# Words that insult or demean a person.
INSULTS = [
    "bastard", "bitch", "clown", "coward", "creep", "cretin", "degenerate", "disgusting", "dumb", "dumbass",
    "filth", "fool", "freak", "garbage", "idiot", "idiotic", "imbecile", "jerk", "liar", "loser", "moron",
    "parasite", "pathetic", "pig", "scum", "slut", "stupid", "trash", "ugly", "vermin", "whore", "worthless",
]
# Phrases that attack the reader or a group.
PHRASES = [
    "drop dead", "get lost", "go to hell", "hate you", "kill yourself", "nobody likes you", "piece of trash",
    "shut up", "you people are", "you should die",
]

# Labelled rows used for fitting, at most.
MAX_LABELLED = 20_000
# Words taken from the labelled rows as voters, at most.
MAX_LEARNED = 200
# A learned voter fires on so many times as large a share of toxic as of clean texts,
# and the shares differ by so many standard errors.
MIN_LIFT = 3.0
MIN_Z = 4.0
# Bytes of a word's beginning that make a voter, written with a final "*".
STEM_BYTES = 4
# Share of the labels taken as right before the model has seen the other voters.
LABEL_ACCURACY = 0.98
THRESHOLD = 0.3


def _words_and_stems(words: Sequence[bytes]) -> set[bytes]:
    own = set(words)
    return own | {word[:STEM_BYTES] + b"*" for word in own}


def _fired(text: bytes, words: frozenset[bytes], phrases: Sequence[bytes]) -> list[bytes]:
    """Voters that fire on a text: words and word beginnings it has, phrases it contains."""
    own = words_of(text)
    found = list(words & _words_and_stems(own))
    if phrases:
        joined = b" %b " % b" ".join(own)
        found += [phrase for phrase in phrases if b" %b " % phrase in joined]
    return found


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over the voters' words and phrases."""

    bias: float
    weights: dict[bytes, float]

    def score(self, text: str | Column) -> Column:
        """Column with the probability (0 to 1) that a text is toxic; NULL text counts as empty."""
        words = frozenset(v for v in self.weights if b" " not in v)
        phrases = [v for v in self.weights if b" " in v]
        bias, weights = self.bias, self.weights

        @F.arrow_udf("double")
        @releasing
        def probability(texts: pa.Array) -> pa.Array:
            sums = [sum(sorted(weights[v] for v in _fired(t, words, phrases))) for t in utf8(texts)]
            return pa.array(_sigmoid(np.array(sums, float) + bias))

        return probability(text)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def posterior_labels(votes: np.ndarray, labels: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Probability of toxicity for each row, from all voters and the given labels.

    ``votes`` is a 0/1 matrix (row, voter).  Expectation-maximization for two
    classes in which voter ``j`` fires at rates of its own; the evidence of
    voters that fire together beyond what the classes explain is shared.
    """
    posterior = np.where(labels > 0, LABEL_ACCURACY, 1 - LABEL_ACCURACY)
    truth = np.log(LABEL_ACCURACY / (1 - LABEL_ACCURACY)) * np.where(labels > 0, 1, -1)
    for _ in range(rounds):
        toxic, clean = posterior.sum() + 1, (1 - posterior).sum() + 1
        on_toxic, on_clean = (posterior @ votes + 0.5) / (toxic + 1), ((1 - posterior) @ votes + 0.5) / (clean + 1)
        rest = votes - np.outer(posterior, on_toxic) - np.outer(1 - posterior, on_clean)
        spread = np.sqrt((rest ** 2).mean(axis=0)) + 1e-9
        together = np.clip(rest.T @ rest / len(rest) / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(together, 1)
        share = 1 / np.where(together > 0.1, together, 0).sum(axis=0)
        fires = np.log(on_toxic / on_clean) * share
        silent = np.log((1 - on_toxic) / (1 - on_clean)) * share
        new = _sigmoid(truth + votes @ (fires - silent) + silent.sum())
        done = np.abs(new - posterior).max() < 1e-4
        posterior = new
        if done:
            break
    return posterior


def _logistic_weights(votes: np.ndarray, targets: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Ridge logistic regression on soft labels by Newton steps; the last weight is the bias."""
    x = np.hstack([votes, np.ones((len(votes), 1))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = _sigmoid(x @ weights)
        slope = x.T @ (p - targets) + ridge * weights
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _telling_words(sample: DataFrame, most: int) -> list[bytes]:
    """Words and word beginnings that most clearly go with toxic labels in the sample."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, object]]:
        counts = Counter(), Counter()
        for batch in batches:
            for text, label in zip(utf8(batch.column(0)), batch.column(1).to_pylist()):
                counts[label].update(_words_and_stems(words_of(text)))
        words = list(counts[0].keys() | counts[1].keys())
        yield {"word": words, "clean": [counts[0][w] for w in words], "toxic": [counts[1][w] for w in words]}

    rows = dict(map(tuple, sample.groupBy("label").count().collect()))
    n = {label: float(rows.get(label, 0)) + 1 for label in (0, 1)}
    counted = map_batches(sample, "word binary, clean long, toxic long", task).groupBy("word").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    toxic, clean = F.col("toxic") / n[1], F.col("clean") / n[0]
    both = (F.col("toxic") + F.col("clean")) / (n[0] + n[1])
    top = counted.filter(toxic >= MIN_LIFT * clean).withColumn(
        "z", (toxic - clean) / F.sqrt(both * (1 - both) * (1 / n[0] + 1 / n[1]))).filter(F.col("z") >= MIN_Z)
    return [bytes(r["word"]) for r in top.orderBy(F.desc("z"), "word").limit(most).collect()]


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 label_column: str = "toxic", max_labelled: int = MAX_LABELLED,
                 max_learned: int = MAX_LEARNED) -> ToxicityModel:
    """Fit the classifier on at most ``max_labelled`` rows of ``labels`` (a fixed pseudo-random choice).

    Of the words that go with toxic labels, the ``max_learned`` clearest become voters.

    ``labels`` has the id and a 0/1 label; rows with a NULL in either are left
    out.  Without any labelled text the lexicon and phrases alone decide.
    """
    chosen = labels.select(F.col(id_column).alias("_id"), F.col(label_column).cast("int").alias("label")).filter(
        "_id IS NOT NULL AND label IN (0, 1)").orderBy(F.xxhash64("_id"), "label").limit(max_labelled)
    # The sample's size is bounded, so it goes to the documents and no text is shuffled.
    texts = docs.select(F.col(id_column).alias("_doc"), F.col(text_column).alias("_text"))
    sample = texts.join(F.broadcast(chosen), F.col("_doc") == F.col("_id")).select("_text", "label")
    voters = sorted({v.encode() for v in INSULTS + PHRASES} | set(_telling_words(sample, max_learned)))
    place = {voter: i for i, voter in enumerate(voters)}
    words, phrases = frozenset(v for v in voters if b" " not in v), [v for v in voters if b" " in v]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, object]]:
        for batch in batches:
            fired = [[place[v] for v in _fired(t, words, phrases)] for t in utf8(batch.column(0))]
            yield {"fired": fired, "label": batch.column(1)}

    rows = map_batches(sample, "fired array<int>, label int", task).collect()
    if not rows:
        return ToxicityModel(-4.0, dict.fromkeys(voters, 4.0))
    votes = np.zeros((len(rows), len(voters)))
    for i, row in enumerate(rows):
        votes[i, row["fired"]] = 1
    seen = votes.any(axis=0)
    labels_given = np.array([row["label"] for row in rows])
    targets = posterior_labels(votes[:, seen], labels_given)
    weights = _logistic_weights(votes[:, seen], targets)
    # Voters that the sample never shows get the typical weight of those it does.
    typical = float(np.median(weights[:-1][weights[:-1] > 0])) if (weights[:-1] > 0).any() else 4.0
    known = dict(zip(np.array(voters, object)[seen], weights[:-1].tolist()))
    return ToxicityModel(float(weights[-1]), {v: known.get(v, typical) for v in voters})
