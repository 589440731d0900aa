"""Document quality: counting rules, then a line model that tells text from boilerplate.

The counting rules reject very short and very repetitive texts.  What passes is
read as a sequence of lines.  A linear-chain conditional random field labels
each line as content or boilerplate: a line's own look speaks for one label,
and neighbouring lines tend to share theirs.  The Viterbi path gives the best
labelling of the whole text, and the share of characters in content lines
decides whether the text stays.

A line's look is a set of yes/no features packed into one small number, so the
model is a table with one weight per combination and four transition weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicecensus.llm.arrow import map_batches, utf8

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
# A text stays if content lines hold at least this share of its characters.
MIN_CONTENT_SHARE = 0.5
# Labelled texts used for fitting, at most; all their lines are.
MAX_LABELLED = 2_000
# Longer texts are learned from in sequences of so many lines.
_LINES_AT_ONCE = 40

_MENU = re.compile(
    rb"(?i)copyright|all rights reserved|cookie|subscribe|sign up|log ?in|privacy policy|terms of (use|service)"
    rb"|licensed under|click here|read more|share this")
N_FEATURES = 10


def line_features(line: bytes) -> int:
    """A line's yes/no features as bits of one number."""
    words = line.split()
    n, size = len(words) or 1, len(line) or 1
    upper = size - len(line.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    digits = size - len(line.translate(None, b"0123456789"))
    symbols = size - len(line.translate(None, SYMBOLS + b"{}=_~^\\"))
    flags = (
        n < 4, n < 12, 3 * upper > size, 5 * digits > size, 50 * symbols > size, 10 * symbols > size,
        2 * len(set(words)) < n, 3 * line.count(b"!") > n, line.rstrip()[-1:] in (b".", b"!", b"?", b'"', b":"),
        _MENU.search(line) is not None,
    )
    return sum(1 << i for i, flag in enumerate(flags) if flag)


def text_lines(text: bytes) -> list[bytes]:
    """Lines that have a word."""
    return [line for line in text.split(b"\n") if line.strip()]


@dataclass(frozen=True)
class LineModel:
    """Linear-chain field with two labels: 1 for content, 0 for boilerplate.

    ``emission`` holds, per feature, how much it speaks for content (the last
    one is always on); ``transition[a][b]`` scores label b after label a.
    """

    emission: np.ndarray
    transition: np.ndarray

    def table(self) -> list[float]:
        """Score for content of every combination of features."""
        bits = (np.arange(1 << N_FEATURES)[:, None] >> np.arange(N_FEATURES)) & 1
        return (bits @ self.emission[:-1] + self.emission[-1]).tolist()

    def label(self, features: Sequence[int], table: Sequence[float] | None = None) -> list[int]:
        """The most probable labels of a sequence of lines (Viterbi); ties go to content."""
        table = table or self.table()
        (t00, t01), (t10, t11) = self.transition.tolist()
        zero, one, back = 0.0, 0.0, []
        for i, feature in enumerate(features):
            if i:
                from_zero, from_one = zero + t01 > one + t11, zero + t00 > one + t10
                back.append((not from_one, not from_zero))
                zero, one = max(zero + t00, one + t10), max(zero + t01, one + t11)
            one += table[feature]
        if not features:
            return []
        labels = [int(one >= zero)]
        for step in reversed(back):
            labels.append(int(step[labels[-1]]))
        return labels[::-1]


def fit_line_model(sequences: Sequence[tuple[Sequence[int], int]], rounds: int = 120, rate: float = 0.5,
                   penalty: float = 1e-3) -> LineModel:
    """Maximum-likelihood weights from (features of the lines, label of the whole text) pairs.

    Gradient steps with sums over all labellings by the forward-backward
    recursion, run for all sequences at once.
    """
    sequences = sorted(((features[i:i + _LINES_AT_ONCE], label, len(features)) for features, label in sequences
                        for i in range(0, len(features), _LINES_AT_ONCE)), key=lambda s: -len(s[0]))
    emission, transition = np.zeros(N_FEATURES + 1), np.zeros((2, 2))
    if not sequences:
        emission[-1] = 1.0
        return LineModel(emission, transition)
    lengths = np.array([len(s[0]) for s in sequences])
    codes = np.zeros((lengths[0], len(sequences)), np.int64)
    for j, (features, _, _) in enumerate(sequences):
        codes[:len(features), j] = features
    x = np.concatenate([(codes[..., None] >> np.arange(N_FEATURES)) & 1, np.ones((*codes.shape, 1), np.int64)], axis=2)
    live = np.arange(lengths[0])[:, None] < lengths
    # Both labels weigh the same however many texts have them, and so do long and short texts.
    truth, weight = np.array([s[1] for s in sequences]), 1 / np.array([s[2] for s in sequences])
    for label in (truth > 0, truth == 0):
        weight[label] /= max(1, (weight * lengths)[label].sum())
    momentum_e, momentum_t = np.zeros_like(emission), np.zeros_like(transition)
    for _ in range(rounds):
        score = np.stack([np.zeros(codes.shape), x @ emission], axis=2)
        forward, backward = np.zeros_like(score), np.zeros_like(score)
        forward[0] = score[0]
        for t in range(1, len(codes)):
            step = np.logaddexp.reduce(forward[t - 1][:, :, None] + transition, axis=1) + score[t]
            forward[t] = np.where(live[t][:, None], step, forward[t - 1])
        total = np.logaddexp.reduce(forward[-1], axis=1)
        for t in range(len(codes) - 2, -1, -1):
            step = np.logaddexp.reduce(transition + (score[t + 1] + backward[t + 1])[:, None, :], axis=2)
            backward[t] = np.where(live[t + 1][:, None], step, 0)
        content = np.exp(forward[..., 1] + backward[..., 1] - total)
        slope_e = np.einsum("tn,tnf->f", np.where(live, (truth - content) * weight, 0), x)
        pair = np.exp(forward[:-1, :, :, None] + transition + (score[1:] + backward[1:])[:, :, None, :]
                      - total[:, None, None]) * (live[1:] * weight)[:, :, None, None]
        seen = np.zeros((2, 2))
        for label in (0, 1):
            seen[label, label] = ((lengths - 1) * weight)[truth == label].sum()
        momentum_e = 0.9 * momentum_e + slope_e - penalty * emission
        momentum_t = 0.9 * momentum_t + seen - pair.sum(axis=(0, 1)) - 10 * penalty * transition
        emission, transition = emission + rate * momentum_e, transition + rate * momentum_t
    return LineModel(emission, transition)


def train_line_model(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     label_column: str = "quality", max_labelled: int = MAX_LABELLED) -> LineModel:
    """Fit the line model on at most ``max_labelled`` rows of ``labels`` (a fixed pseudo-random choice).

    A text's label (1 good, 0 bad) is taken for each of its lines.
    """
    chosen = labels.select(F.col(id_column).alias("_id"), F.col(label_column).cast("int").alias("label")).filter(
        "_id IS NOT NULL AND label IN (0, 1)").orderBy(F.xxhash64("_id"), "label").limit(max_labelled)
    texts = docs.select(F.col(id_column).alias("_doc"), F.col(text_column).alias("_text"))
    sample = texts.join(F.broadcast(chosen), F.col("_doc") == F.col("_id")).select("_text", "label")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, object]]:
        for batch in batches:
            yield {"label": batch.column(1), "lines": [
                [line_features(line) for line in text_lines(text)] for text in utf8(batch.column(0))]}

    rows = map_batches(sample, "label int, lines array<int>", task).collect()
    return fit_line_model(sorted((r["lines"], r["label"]) for r in rows))


def repeated_words(words: Sequence[bytes]) -> int:
    """Words that lie in a three-word window found at least twice in the text."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    pairs = ids[:-2] * len(number) + ids[1:-1]
    if len(number) >= 1 << 20:  # three numbers would not fit into 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, window, count = np.unique(pairs * len(number) + ids[2:], return_inverse=True, return_counts=True)
    again = count[window] > 1
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[i:len(again) + i] |= again
    return int(covered.sum())


def judge_quality(docs: DataFrame, model: LineModel, id_column: str = "doc_id", text_column: str = "text",
                  min_content_share: float = MIN_CONTENT_SHARE) -> DataFrame:
    """One row of counts and verdicts for every row of ``docs``.

    ``n_words`` words (split at ASCII white space), ``word_chars`` characters in
    them, ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an
    earlier line), ``n_repeat_words`` (words in repeated three-word windows),
    ``base_failed`` (fewer than 50 words, or over half of them repeated),
    ``content_share`` (characters in content lines) and ``kept``.  A NULL or
    empty text has no words and fails.  Only the two named columns are read.
    """
    table = model.table()

    def judge(text: bytes) -> tuple[int, int, int, int, int, bool, float, bool]:
        words = text.split()
        joined = b"".join(words)
        lines = text_lines(text)
        repeats = repeated_words(words)
        failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * len(words)
        labels = model.label([line_features(line) for line in lines], table)
        sizes = [len(line) for line in lines]
        share = sum(s for s, label in zip(sizes, labels) if label) / (sum(sizes) or 1)
        return (len(words), len(joined.decode(errors="replace")), len(text) - len(text.translate(None, SYMBOLS)),
                len(lines) - len(set(lines)), repeats, failed, share, not failed and share >= min_content_share)

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "content_share",
             "kept"]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, object]]:
        for batch in batches:
            rows = [judge(text) for text in utf8(batch.column(1))]
            yield {id_column: batch.column(0)} | {name: [row[i] for row in rows] for i, name in enumerate(names)}

    kind = docs.schema[id_column].dataType.simpleString()
    return map_batches(docs.select(id_column, text_column), f"`{id_column}` {kind}, n_words long, word_chars long, "
                       "n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
                       "content_share double, kept boolean", task)
