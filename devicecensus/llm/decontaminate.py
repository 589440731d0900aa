"""Finding benchmark items inside training documents.

An item is cut into windows of ten words.  Each window is a set of three-word
shingles, all of which must occur in a document that holds the window, so one
necessary shingle is enough to find it: the one that is rarest in the whole
corpus, counted beforehand.  A document that has this shingle is a candidate;
the window must fit into the document at the shingle's position, and its words
are then compared one by one.

The windows of all items are gone through in blocks of bounded size.  Each
block is sent to the tasks that read the documents, so the corpus is never
shuffled, however many items there are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicecensus.llm.arrow import map_batches, utf8, words_of
from devicecensus.session import written

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
# Windows searched for in one pass over the documents (about 20 MB in every task).
WINDOWS_PER_BLOCK = 200_000


def item_windows(items: DataFrame, id_column: str, text_column: str, window_words: int) -> DataFrame:
    """(item, window) rows: every run of ``window_words`` words, or a shorter item as a whole."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, object]]:
        for batch in batches:
            found = set()
            for item, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                words = words_of(text)
                for i in range(max(1, len(words) - window_words + 1) if words else 0):
                    found.add((item, b" ".join(words[i:i + window_words])))
            yield {"item": [item for item, _ in found], "window": [window for _, window in found]}

    named = items.select(F.coalesce(F.col(id_column).cast("string"), F.lit("")), text_column)
    return map_batches(named, "item string, window binary", task).distinct()


class WindowIndex:
    """Windows of one block, found through their rarest shingle."""

    def __init__(self, rows: Sequence[tuple[str, bytes]], window_words: int):
        owners: dict[bytes, list[str]] = {}
        for item, window in rows:
            owners.setdefault(bytes(window), []).append(item)
        self.items = list(owners.values())
        split = [window.split(b" ") for window in owners]
        self.number = {word: i for i, word in enumerate(sorted({w for words in split for w in words}), 1)}
        self.lengths = np.array([len(words) for words in split], np.int64)
        self.words = np.zeros((len(split), window_words), np.int64)
        for row, words in zip(self.words, split):
            row[:len(words)] = [self.number[word] for word in words]
        # One row per window and position of a shingle in it.
        size = np.minimum(self.lengths, SHINGLE_WORDS)
        per_window = self.lengths - size + 1
        self.window = np.repeat(np.arange(len(split)), per_window)
        self.offset = np.arange(len(self.window)) - np.repeat(np.cumsum(per_window) - per_window, per_window)
        self.codes = np.array([
            self._code(self.words[w, o:o + size[w]]) for w, o in zip(self.window.tolist(), self.offset.tolist())],
            np.int64)
        self.sizes = sorted(set(size.tolist()))
        self.shingles = np.unique(self.codes)

    def _code(self, numbers: np.ndarray) -> np.ndarray:
        """One number for a shingle: its word numbers as digits (zero marks a missing word)."""
        code = np.zeros(numbers.shape[1:], np.int64)
        for i in range(len(numbers)):
            code = code * (len(self.number) + 1) + numbers[i]
        return code

    def keep_rarest(self, counts: dict[int, int]) -> None:
        """Leave one shingle per window: the one that the fewest places of the corpus have."""
        seen = np.array([counts.get(code, 0) for code in self.codes.tolist()], np.int64)
        order = np.lexsort((self.offset, seen, self.window))
        first = order[np.concatenate([[True], np.diff(self.window[order]) > 0])] if len(order) else order
        first = first[seen[first] > 0]  # a shingle that no document has rules its window out
        first = first[np.argsort(self.codes[first], kind="stable")]
        self.codes, self.window, self.offset = self.codes[first], self.window[first], self.offset[first]
        self.shingles = np.unique(self.codes)

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """The words' numbers, zero for words that no window has."""
        get = self.number.get
        return np.fromiter((get(word, 0) for word in words), np.int64, len(words))

    def shingles_in(self, numbers: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(positions, codes) of the text's shingles that are in ``self.shingles``."""
        known = numbers > 0
        for size in self.sizes:
            n = len(numbers) - size + 1
            if n <= 0 or not len(self.shingles):
                continue
            at = known[:n]
            for i in range(1, size):
                at = at & known[i:n + i]
            at = np.flatnonzero(at)
            codes = self._code(np.stack([numbers[at + i] for i in range(size)]))
            place = np.minimum(np.searchsorted(self.shingles, codes), len(self.shingles) - 1)
            same = self.shingles[place] == codes
            yield at[same], codes[same]

    def find(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start positions, windows) of all windows in a text."""
        starts, windows = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for at, codes in self.shingles_in(numbers):
            low = np.searchsorted(self.codes, codes)
            many = np.searchsorted(self.codes, codes, "right") - low
            entry = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many - low, many)
            window, start = self.window[entry], np.repeat(at, many) - self.offset[entry]
            fits = (start >= 0) & (start + self.lengths[window] <= len(numbers))
            start, window = start[fits], window[fits]
            for i in range(self.words.shape[1]):  # word by word, among those that agree so far
                word = self.words[window, i]
                same = (word == 0) | (numbers[np.minimum(start + i, len(numbers) - 1)] == word)
                start, window = start[same], window[same]
            starts.append(start)
            windows.append(window)
        return np.concatenate(starts), np.concatenate(windows)


def _count_shingles(docs: DataFrame, index: WindowIndex) -> dict[int, int]:
    """How often each of the index's shingles occurs in all documents."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, object]]:
        counts = np.zeros(len(index.shingles), np.int64)
        for batch in batches:
            for text in utf8(batch.column(0)):
                for _, codes in index.shingles_in(index.numbers(words_of(text))):
                    np.add.at(counts, np.searchsorted(index.shingles, codes), 1)
        seen = np.flatnonzero(counts)
        yield {"code": index.shingles[seen], "n": counts[seen]}

    counted = map_batches(docs, "code long, n long", task).groupBy("code").agg(F.sum("n"))
    return dict(map(tuple, counted.collect()))


def find_items(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_id_column: str = "item_id", item_text_column: str = "text",
               window_words: int = WINDOW_WORDS, windows_per_block: int = WINDOWS_PER_BLOCK) -> DataFrame:
    """(id, n_words, n_hit, spans, items) for every row of ``docs``.

    ``items`` lists the ids of all items that share a window with the text, and
    ``spans`` the word ranges (start, end, start, end, ...) that those windows
    cover, merged and in order, ``n_hit`` words in all.  Words are lower-cased (A-Z) runs of letters,
    digits and non-ASCII characters.  An item of fewer words than a window is
    one window; a text or item without words (NULL, empty) matches nothing.
    Equal windows count for each of their items, and repeated rows each get
    their row.  An item without an id appears as an empty string.
    """
    windows = written(item_windows(items, item_id_column, item_text_column, window_words), "item-windows")
    blocks = max(1, -(-windows.count() // windows_per_block))
    block_of = F.pmod(F.xxhash64("item", "window"), F.lit(blocks))
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.lit(0).cast("long").alias(
        "n_words"), F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<long>").alias("spans"), F.array().cast("array<string>").alias("items"))
    for block in range(blocks):
        index = WindowIndex(windows.filter(block_of == block).collect(), window_words)
        index.keep_rarest(_count_shingles(docs.select(text_column), index))
        last = block == blocks - 1

        def task(batches: Iterator[pa.RecordBatch], index: WindowIndex = index,
                 last: bool = last) -> Iterator[dict[str, object]]:
            for batch in batches:
                out: dict[str, list] = {"n_words": [], "n_hit": [], "spans": [], "items": []}
                earlier = zip(batch.column(4).to_pylist(), batch.column(5).to_pylist())
                for text, (spans, found) in zip(utf8(batch.column(1)), earlier):
                    words = words_of(text)
                    starts, hits = index.find(index.numbers(words))
                    ends = starts + index.lengths[hits]
                    out["n_words"].append(len(words))
                    spans = merge_spans(np.concatenate([starts, np.array(spans[::2], np.int64)]),
                                        np.concatenate([ends, np.array(spans[1::2], np.int64)]))
                    out["spans"].append(spans)
                    out["n_hit"].append(int((spans[1::2] - spans[::2]).sum()))
                    out["items"].append(sorted({*found, *(i for h in set(hits.tolist()) for i in index.items[h])}))
                yield out | {"id": batch.column(0)} | ({} if last else {"text": batch.column(1)})

        text = "" if last else "text string, "
        rows = map_batches(rows, f"id {kind}, {text}n_words long, n_hit long, spans array<long>, "
                           "items array<string>", task)
    return rows.withColumnRenamed("id", id_column)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Overlapping or touching ranges joined, as start, end, start, end, ..."""
    if not len(starts):
        return np.empty(0, np.int64)
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    cut = np.flatnonzero(starts[1:] > reach[:-1])
    return np.stack([starts[np.concatenate([[0], cut + 1])], reach[np.concatenate([cut, [-1]])]], axis=1).ravel()
