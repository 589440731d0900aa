"""Sampled segmentations of texts into the pieces of a SentencePiece vocabulary.

Training on several segmentations of the same text makes a language model less
dependent on one way to cut words.  All ways to write a word as pieces form a
lattice.  Forward filtering sums the probability of everything up to each
character; backward sampling then draws pieces from the end of the word, each in
proportion to the share of that sum that goes through it.  This gives exact
draws from the distribution over whole segmentations.

Draws come from a hash of the row's key and the place in the text, so a row gets
the same pieces however the table is partitioned and however often a task runs.
Pieces never cross a space or line break, so a word's lattice is built once and
serves all its occurrences; the draws of many words are made together in NumPy.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from devicecensus.llm.arrow import releasing

MODEL_FILE = "piece_bpe_32k.model"
# Lattice states kept for reuse in a task; beyond that the words seen so far are dropped.
MAX_STATES = 800_000
# Exponent on piece probabilities; small values make draws more varied.
SHARPNESS = 0.25
_CHARS_AT_ONCE = 250_000
_SPACE = "▁"
_BASE = 0x100000001B3
_STEP = np.uint64(0x9E3779B97F4A7C15)
_WORDS_AT_ONCE = 30_000
_WORDS = re.compile(r" ?[^ \n]+| |\n")


def default_model() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class _Numbering(dict):
    """Numbers words in the order in which they are first looked up; ``new`` collects them."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number


class PieceLattice:
    """Lattices of words over one vocabulary, and draws from them.

    A state is a word with a position in it.  Every state lists the pieces that
    can end there, with running totals of their probability.
    """

    def __init__(self, model: bytes, sharpness: float):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(vocabulary.get_piece_size())
        self.byte = {int(vocabulary.id_to_piece(i)[1:-1], 16): i for i in ids if vocabulary.is_byte(i)}
        pieces = {vocabulary.id_to_piece(i): i for i in ids if not (
            vocabulary.is_byte(i) or vocabulary.is_control(i) or vocabulary.is_unknown(i))}
        # A vocabulary built by merges has ranks, not probabilities: take Zipf's law for them.
        ranked = sorted(pieces, key=lambda piece: -vocabulary.get_score(pieces[piece]))
        total = sum(1 / rank for rank in range(1, len(ranked) + 1))
        # A piece with a space behind another character would cross words.
        self.pieces = {
            piece.replace(_SPACE, " "): (pieces[piece], -sharpness * math.log(rank * total))
            for rank, piece in enumerate(ranked, 1) if _SPACE not in piece[1:]}
        self.rare = -sharpness * math.log(2 * len(ranked) * total)
        self.prefixes = self._prefix_tables()
        self.text = [b""] * len(ids)
        for piece, i in pieces.items():
            self.text[i] = piece.replace(_SPACE, " ").encode()
        for value, i in self.byte.items():
            self.text[i] = bytes([value])
        self.clear()

    def _prefix_tables(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per length: sorted hashes of all beginnings of pieces, with their piece (or -1) and log weight."""
        tables: list[dict[int, tuple[int, float]]] = [{} for _ in range(max(map(len, self.pieces)))]
        for piece, entry in self.pieces.items():
            value = 0
            for size, character in enumerate(piece, 1):
                value = (value * _BASE + ord(character) + 1) % (1 << 64)
                tables[size - 1].setdefault(value, (-1, 0.0))
            tables[-1 + len(piece)][value] = entry
        out = []
        for table in tables:
            keys = sorted(table)
            out.append((np.array(keys, np.uint64), np.array([table[k][0] for k in keys], np.int32),
                        np.array([table[k][1] for k in keys])))
        return out

    def clear(self) -> None:
        """Forget all lattices."""
        self.words = _Numbering()
        self.states = 0
        self.last_state = np.empty(0, np.int64)  # per word
        self.size = np.empty(0, np.int64)
        self.reach = np.empty(0)  # state number plus running total of probability, per edge
        self.piece = np.empty(0, np.int32)  # per edge; -1 - code point for a character without a piece
        self.length = np.empty(0, np.int8)

    def _edges(self, codes: np.ndarray, word_end: np.ndarray) -> tuple[np.ndarray, ...]:
        """(last character, length, piece, log weight) of all pieces in the words."""
        found, at, value = [], np.arange(len(codes)), np.zeros(len(codes), np.uint64)
        for size, (keys, pieces, weights) in enumerate(self.prefixes, 1):
            inside = at + size <= word_end[at]
            at = at[inside]
            value = value[inside] * np.uint64(_BASE) + codes[at + size - 1] + np.uint64(1)
            entry = np.minimum(np.searchsorted(keys, value), len(keys) - 1)
            known = keys[entry] == value
            whole = known & (pieces[entry] >= 0)
            found.append((at[whole] + size - 1, np.full(whole.sum(), size), pieces[entry[whole]],
                          weights[entry[whole]]))
            if size == 1:
                lone = at[~whole]
                found.append((lone, np.ones(len(lone), np.int64), -1 - codes[lone].astype(np.int64),
                              np.full(len(lone), self.rare)))
            at, value = at[known], value[known]
        end, length, piece, weight = (np.concatenate(part) for part in zip(*found))
        order = np.argsort(end, kind="stable")
        return end[order], length[order], piece[order], weight[order]

    def _build(self) -> None:
        """Build the lattices of new words (forward filtering, all words together)."""
        words, self.words.new = self.words.new, []
        if not words:
            return
        size = np.fromiter(map(len, words), np.int64, len(words))
        start = np.cumsum(size) - size
        self.last_state = np.concatenate([self.last_state, start + size - 1 + self.states])
        self.size = np.concatenate([self.size, size])
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.uint64)
        end, length, piece, weight = self._edges(codes, np.repeat(start + size, size))
        first = np.flatnonzero(np.diff(end, prepend=-1))  # every character ends at least one piece
        many = np.diff(first, append=len(end))
        # Log of the summed probability of all ways to write a word up to each character.
        forward, place = np.zeros(len(codes) + 1), np.arange(len(codes)) - np.repeat(start, size)
        begin = np.where(length > place[end], -1, end - length)  # -1: the word's beginning
        by_place = np.argsort(place, kind="stable")
        for state in np.split(by_place, np.cumsum(np.bincount(place))[:-1]):
            count = many[state]
            group = np.cumsum(count) - count
            edge = np.arange(count.sum()) + np.repeat(first[state] - group, count)
            through = forward[begin[edge]] + weight[edge]
            top = np.maximum.reduceat(through, group)
            forward[state] = top + np.log(np.add.reduceat(np.exp(through - np.repeat(top, count)), group))
        share = np.exp(forward[begin] + weight - forward[end])
        running = np.cumsum(share)
        running -= np.repeat(running[first] - share[first], many)
        running[first + many - 1] = 1
        self.reach = np.concatenate([self.reach, end + self.states + np.minimum(running, 1)])
        self.piece = np.concatenate([self.piece, piece.astype(np.int32)])
        self.length = np.concatenate([self.length, length.astype(np.int8)])
        self.states += len(codes)

    def _draw(self, out: np.ndarray, left: np.ndarray, state: np.ndarray, place: np.ndarray, key: np.ndarray) -> None:
        """Backward sampling: one piece at a time for every unfinished word, written to ``out``."""
        while len(state):
            draw = (key ^ (key >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
            draw = (draw ^ (draw >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
            at = np.searchsorted(self.reach, state + (draw >> np.uint64(40)) / (1 << 24), "right")
            length = self.length[at]
            out[place] = self.piece[at]
            left = left - length
            going = np.flatnonzero(left)
            length = length[going]
            left, state, place = left[going], state[going] - length, place[going] - length
            key = key[going] - length.astype(np.uint64) * _STEP

    def sample(self, texts: Sequence[str], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(piece ids of all texts, number of pieces per text)."""
        if self.states > MAX_STATES:
            self.clear()
        number, many = [], []
        for text in texts:
            words = _WORDS.findall(" " + text) if text else []
            number += map(self.words.__getitem__, words)
            many.append(len(words))
        self._build()
        number = np.array(number, np.int64)
        left, state = self.size[number], self.last_state[number]
        place = np.cumsum(left) - 1  # of each word's last character
        size = np.array([len(text) + 1 if text else 0 for text in texts], np.int64)
        text_start = np.cumsum(size) - size
        out = np.full(int(size.sum()), np.iinfo(np.int64).min)
        text = np.repeat(np.arange(len(texts)), many)
        key, offset = seeds[text], text_start[text]
        key += (place - offset).astype(np.uint64) * _STEP
        for i in range(0, len(number), _WORDS_AT_ONCE):
            part = slice(i, i + _WORDS_AT_ONCE)
            self._draw(out, left[part], state[part], place[part], key[part])
        used = np.flatnonzero(out != np.iinfo(np.int64).min)
        ids, owner = out[used], np.searchsorted(text_start + size, used, "right")
        lone = np.flatnonzero(ids < 0)
        if len(lone):  # characters that the vocabulary lacks are spelled as bytes
            codes, which = np.unique(-1 - ids[lone], return_inverse=True)
            spelled = [[self.byte[b] for b in chr(code).encode()] for code in codes.tolist()]
            many = np.ones(len(ids), np.int64)
            many[lone] = np.array([len(some) for some in spelled])[which]
            first = (np.cumsum(many) - many)[lone]
            ids, owner = np.repeat(ids, many), np.repeat(owner, many)
            table = np.array([some + [0] * (4 - len(some)) for some in spelled])[which]
            for i in range(4):
                longer = many[lone] > i
                ids[first[longer] + i] = table[longer, i]
        return ids.astype(np.int32), np.bincount(owner, minlength=len(texts))


_LATTICES: dict[tuple[bytes, float], PieceLattice] = {}  # of this worker process, kept between tasks


def _lattice(model: bytes, sharpness: float) -> PieceLattice:
    key = xxhash.xxh128_digest(model), sharpness
    if key not in _LATTICES:
        _LATTICES[key] = PieceLattice(model, sharpness)
    return _LATTICES[key]


def sample_pieces(text: str | Column, key: str | Column, model_path: str | None = None,
                  sharpness: float = SHARPNESS, seed: int = 0) -> Column:
    """Column with the piece ids of one random segmentation per row.

    Equal ``key``, text and ``seed`` give equal pieces.  A larger ``sharpness``
    prefers the likely segmentations more.  A NULL or empty text has no pieces.
    Ids can be decoded by the SentencePiece library or by ``decode_pieces``.
    """
    with open(model_path or default_model(), "rb") as file:
        model = file.read()

    @F.arrow_udf("array<int>")
    @releasing
    def encode(texts: pa.Array, keys: pa.Array) -> pa.Array:
        lattice = _lattice(model, sharpness)
        seeds = np.array([xxhash.xxh64_intdigest(str(k), seed) for k in keys.to_pylist()], np.uint64)
        values = [value or "" for value in texts.to_pylist()]
        ids, counts, first = [np.empty(0, np.int32)], [np.zeros(1, np.int64)], 0
        size = np.cumsum([len(value) for value in values])
        while first < len(values):
            done = size[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(size, done + _CHARS_AT_ONCE, "right")))
            some, many = lattice.sample(values[first:last], seeds[first:last])
            ids.append(some)
            counts.append(many)
            first = last
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()),
                                        pa.array(np.concatenate(ids), pa.int32()))

    # Spark repeats a deterministic function in every expression that uses its column.
    return encode.asNondeterministic()(text, key)


def decode_pieces(ids: str | Column, model_path: str | None = None) -> Column:
    """Column with the text that piece ids stand for, exactly as it was encoded."""
    with open(model_path or default_model(), "rb") as file:
        model = file.read()

    @F.arrow_udf("string")
    @releasing
    def decode(lists: pa.Array) -> pa.Array:
        text, values = _lattice(model, SHARPNESS).text, lists.flatten().to_numpy()
        ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy()).tolist()
        # The first character is the space that every text gets in front.
        return pa.array([b"".join([text[i] for i in values[a:b].tolist()])[1:].decode(errors="replace")
                         for a, b in zip([0, *ends], ends)], pa.string())

    return decode(ids)
