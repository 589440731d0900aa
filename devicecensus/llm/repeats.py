"""Exact removal of long passages that occur earlier in the corpus.

Every string of ``length`` bytes that also starts earlier (in a document with a
smaller id, or before in the same one) is removed, byte for byte.  Comparing all
such strings would shuffle one row per byte, so they travel in runs:

1. A string is filed under the smallest hash of its short parts (its anchor).
   Neighbouring strings mostly share their anchor, so a text falls into runs of
   some forty strings each.  Equal strings always have equal anchors.
2. Anchors are counted over the corpus.  One that a single run has can't hold a
   repeat, and that settles nearly all text.
3. Runs that share an anchor meet in its bucket.  Where they are all equal, a
   hash of the run is enough.  At the edges of repeated passages they differ, and
   their bytes are sent, so that their strings can be compared one by one.  The
   first occurrence stays, later ones go.

Tasks settle repeats among their own texts before anything is sent.  What is
settled is filed by document, so a passage that a third of all documents share
costs its bucket a few rows per task.  An anchor whose different runs are very
many, or very long, is split: its strings get a bucket each.  Strings count as
equal if two independent 64-bit hashes of them are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devicecensus.llm.arrow import map_batches, releasing, utf8
from devicecensus.llm.decontaminate import merge_spans

LENGTH = 100
# Bytes of the parts whose smallest hash is the anchor.
PART = 24
# Anchors with more runs than this, not all equal, have their strings dealt out one by one.
# A long run counts as several, so this bounds the bytes of a bucket too.
SPLIT_ABOVE = 20_000
_BYTES_AT_ONCE = 400_000
_STRINGS_AT_ONCE = 200_000
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def _join(left: np.ndarray, right: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hashes of two strings made into the hash of their concatenation."""
    mixed = (left ^ (right >> np.uint64(29)) ^ (right << np.uint64(35))) * _MIX[seed]
    return mixed ^ (mixed >> np.uint64(32))


def _part_hashes(data: np.ndarray, part: int, seed: int = 0) -> np.ndarray:
    """Hash of the ``part`` bytes (a multiple of eight) from every position on."""
    eight = np.empty(max(0, len(data) - 7), np.uint64)
    for i in range(min(8, len(eight))):
        eight[i::8] = data[i:i + (len(data) - i) // 8 * 8].view("<u8")
    eight *= _MIX[seed]  # an odd factor and this shift are one-to-one, so no two values meet here
    eight ^= eight >> np.uint64(32)
    whole = eight
    for at in range(8, part, 8):
        whole = _join(whole[:len(eight) - at], eight[at:], seed)
    return whole


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Smallest or largest of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values, size = pick(values[:-size], values[size:]), 2 * size
    return pick(values[:len(values) - width + size], values[width - size:]) if width > size else values


def _later(key1: np.ndarray, key2: np.ndarray, ids: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which rows have the two keys of a row with a smaller (id, start)."""
    later = np.zeros(len(key1), bool)
    order = np.argsort(key1, kind="stable")
    same = key1[order[1:]] == key1[order[:-1]]
    rows = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])] if len(order) else order
    rows = rows[np.lexsort((start[rows], ids[rows], key2[rows], key1[rows]))]
    if len(rows):
        new = np.concatenate([[True], (np.diff(key1[rows]) != 0) | (np.diff(key2[rows]) != 0)])
        first = rows[new][np.cumsum(new) - 1]
        later[rows] = (ids[rows] != ids[first]) | (start[rows] != start[first])
    return later


def _join_settled(row: np.ndarray, start: np.ndarray, count: np.ndarray,
                  later: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows to go on with, and their counts: neighbours that are settled already become one."""
    joined = later[1:] & later[:-1] & (row[1:] == row[:-1]) & (start[1:] == (start + count)[:-1])
    head = np.flatnonzero(np.concatenate([[True], ~joined])) if len(row) else np.empty(0, np.int64)
    return head, np.add.reduceat(count, head) if len(head) else count


class Strings:
    """All strings of ``length`` bytes in some texts, in runs that share an anchor."""

    def __init__(self, texts: Sequence[bytes], length: int, part: int):
        self.length, self.part, self.width = length, part, length - part + 1
        size = np.fromiter(map(len, texts), np.int64, len(texts))
        self.text_start = np.cumsum(size) - size
        self.text_end = self.text_start + np.maximum(size - length + 1, 0)  # of its strings
        self.bytes = b"".join(texts)
        self.parts = self._parts(0)
        self.other_parts: np.ndarray | None = None

    def _parts(self, seed: int) -> np.ndarray:
        data = np.frombuffer(self.bytes, np.uint8)
        return _part_hashes(data, self.part, seed) if len(data) >= self.length else np.empty(0, np.uint64)

    def places(self) -> np.ndarray:
        """Where strings start, in all texts joined."""
        size = self.text_end - self.text_start
        return np.arange(size.sum()) + np.repeat(self.text_start - np.cumsum(size) + size, size)

    def key(self, at: np.ndarray, seed: int) -> np.ndarray:
        """Hash of the string at each place; the two seeds' hashes have nothing in common."""
        if seed and self.other_parts is None:
            self.other_parts = self._parts(seed)
        parts, value = self.other_parts if seed else self.parts, np.zeros(len(at), np.uint64)
        for offset in [*range(0, self.length - self.part, self.part), self.length - self.part]:
            value = _join(value, parts[at + offset], seed)
        return value

    def find_runs(self) -> None:
        """Set the runs' ``text``, ``start`` and ``count`` of strings, ``place`` and ``anchor``."""
        if not len(self.parts):
            self.text = self.start = self.count = self.place = np.empty(0, np.int64)
            self.anchor, self.least = np.empty(0, np.uint64), np.empty(0, np.uint64)
            return
        least = self.least = _sliding(self.parts, self.width, np.minimum)
        edge = np.concatenate([[True], least[1:] != least[:-1], [True]])
        edge[np.minimum(self.text_start, len(least))] = edge[np.minimum(self.text_end, len(least))] = True
        place = np.flatnonzero(edge)
        place, count = place[:-1], np.diff(place)
        text = np.searchsorted(self.text_start, place, "right") - 1
        real = place < self.text_end[text]
        self.text, self.place, self.count = text[real], place[real], count[real]
        self.start = self.place - self.text_start[self.text]
        self.anchor = least[self.place]

    def content(self, seed: int) -> np.ndarray:
        """Hash of each run's bytes, which its first and last string mostly cover."""
        first, last = self.key(self.place, seed), self.key(self.place + self.count - 1, seed)
        whole = _join(_join(first, last, seed), self.count.astype(np.uint64), seed)
        for i in np.flatnonzero(self.count > self.width).tolist():  # a long run that repeats itself
            end = int(self.place[i] + self.count[i]) + self.length - 1
            whole[i] = xxhash.xxh64_intdigest(self.bytes[self.place[i]:end], seed)
        return whole

    def periodic(self) -> np.ndarray:
        """Runs that may repeat a string: their anchor's part follows again within reach."""
        if not len(self.least):
            return np.zeros(0, bool)
        pad = np.zeros(self.width - 1, np.uint64)
        largest = _sliding(np.concatenate([pad, self.least, pad]), self.width, np.maximum)
        places = np.flatnonzero(largest == self.parts)  # parts that are the smallest of some string
        again = (np.diff(places) <= self.width) & (self.parts[places[1:]] == self.parts[places[:-1]])
        return np.isin(self.anchor, self.parts[places[1:]][again])


def _slices(texts: Sequence[bytes]) -> Iterator[tuple[int, Sequence[bytes]]]:
    """Neighbouring texts of about ``_BYTES_AT_ONCE`` bytes together, with the first one's number."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= _BYTES_AT_ONCE or i == len(texts) - 1:
            yield first, texts[first:i + 1]
            first, size = i + 1, 0


def _anchors(docs: DataFrame, length: int, part: int) -> DataFrame:
    """(id, anchor, content) for every run; one that may repeat itself has two rows, or more if it is long."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, object]]:
        for batch in batches:
            for first, texts in _slices(utf8(batch.column(1))):
                runs = Strings(texts, length, part)
                runs.find_runs()
                again, content = np.flatnonzero(runs.periodic()), runs.content(0)
                again = np.repeat(again, -(-runs.count[again] // runs.width))  # other runs never exceed the width
                yield {"id": batch.column(0).take(pa.array(np.concatenate([runs.text, runs.text[again]]) + first)),
                       "anchor": np.concatenate([runs.anchor, runs.anchor[again]]).view(np.int64),
                       "content": np.concatenate([content, ~content[again]]).view(np.int64)}

    kind = docs.schema["id"].dataType.simpleString()
    return map_batches(docs, f"id {kind}, anchor long, content long", task)


def _shared_runs(docs: DataFrame, length: int, part: int) -> DataFrame:
    """Runs, or single strings, that may occur elsewhere, filed by bucket.

    ``docs`` has three lists of anchors for each text: whose runs are all equal,
    whose runs differ, and whose strings are to be dealt out one by one.  Equal
    ``bucket`` and ``content`` mean equal bytes, unless ``bytes`` are given.  Rows
    that repeat a text of the same batch are ``later`` already; they need no
    comparison, and their bucket is their document's.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, object]]:
        for batch in batches:
            ids = batch.column(0)
            marked = np.flatnonzero(batch.column(2).is_valid().to_numpy(zero_copy_only=False))
            if not len(marked):
                continue
            texts = utf8(batch.column(1).take(pa.array(marked)))
            rank = np.zeros(len(ids), np.int64)
            rank[marked] = np.unique(ids.take(pa.array(marked)).to_numpy(zero_copy_only=False), return_inverse=True)[1]
            columns: dict[str, list] = {n: [] for n in (
                "row", "bucket", "content", "start", "count", "later", "bytes")}

            def add(row: np.ndarray, bucket: np.ndarray, content: np.ndarray, start: np.ndarray, count: np.ndarray,
                    later: np.ndarray, data: list, columns: dict[str, list] = columns) -> None:
                for name, values in zip(columns, (row, bucket, content, start, count, later)):
                    columns[name].append(values)
                columns["bytes"] += data

            for first, some in _slices(texts):
                runs = Strings(some, length, part)
                runs.find_runs()
                row, anchor = marked[runs.text + first], runs.anchor.view(np.int64)
                last = marked[first + len(some) - 1]
                equal, mixed, split = (np.isin(anchor, batch.column(i).slice(
                    marked[first], last - marked[first] + 1).flatten().to_numpy()) for i in (2, 3, 4))
                content = runs.content(1).view(np.int64)
                at = np.flatnonzero(equal | mixed)
                add(row[at], anchor[at], content[at], runs.start[at], runs.count[at], np.zeros(len(at), bool),
                    [some[t][a:a + n + length - 1] if m else None for t, a, n, m in zip(
                        runs.text[at].tolist(), runs.start[at].tolist(), runs.count[at].tolist(), mixed[at].tolist())])
                at = np.flatnonzero(split)
                size = runs.count[at]
                offset = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                place, one = np.repeat(runs.place[at], size) + offset, np.ones(len(offset), np.int64)
                of, start = np.repeat(row[at], size), np.repeat(runs.start[at], size) + offset
                bucket, content = runs.key(place, 0).view(np.int64), runs.key(place, 1).view(np.int64)
                # Long runs have a string per byte, so these are settled slice by slice first.
                later = _later(bucket, content, rank[of], start)
                head, count = _join_settled(of, start, one, later)
                add(of[head], bucket[head], content[head], start[head], count, later[head], [None] * len(head))

            row, bucket, content, start, count, later = (np.concatenate(columns[n]) for n in list(columns)[:-1])
            rest = np.flatnonzero(~later)
            later[rest] = _later(bucket[rest], content[rest], rank[row[rest]], start[rest])
            head, count = _join_settled(row, start, count, later)
            data = columns["bytes"]
            yield {"bucket": bucket[head], "content": content[head], "id": ids.take(pa.array(row[head])),
                   "start": start[head], "count": count,
                   "later": later[head], "bytes": [None if later[i] else data[i] for i in head.tolist()]}

    kind = docs.schema["id"].dataType.simpleString()
    runs = map_batches(docs, f"bucket long, content long, id {kind}, start long, count long, later boolean, "
                       "bytes binary", task)
    return runs.withColumn("bucket", F.when(F.col("later"), F.xxhash64("id")).otherwise(F.col("bucket")))


def _later_strings(shared: DataFrame, length: int, part: int) -> DataFrame:
    """(id, start, count): strings that occur earlier, in runs."""
    rows = shared.repartition("bucket").sortWithinPartitions("bucket")

    def settle(table: pa.Table) -> dict[str, object]:
        ids = table["id"].combine_chunks()
        rank = np.unique(ids.to_numpy(zero_copy_only=False), return_inverse=True)[1]
        bucket, content, start, count, later = (
            table[n].to_numpy() for n in ("bucket", "content", "start", "count", "later"))
        later = later.copy()
        sent = table["bytes"].is_valid().to_numpy()
        keyed = np.flatnonzero(~sent & ~later)
        later[keyed] = _later(bucket[keyed], content[keyed], rank[keyed], start[keyed])
        gone = np.flatnonzero(later)
        sent = np.flatnonzero(sent)
        strings = Strings(table["bytes"].combine_chunks().take(pa.array(sent)).to_pylist(), length, part)
        place = strings.places()

        def origin(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Row and start in its text of the strings at some places."""
            text = np.searchsorted(strings.text_start, place, "right") - 1
            return sent[text], start[sent[text]] + place - strings.text_start[text]

        # Equal strings have equal keys, so a large bucket can be gone through in parts.
        parts = 1 + len(place) // _STRINGS_AT_ONCE
        key = np.concatenate([strings.key(some, 0) for some in np.array_split(place, parts)])
        found = [np.empty(0, np.int64)]
        for i in range(parts):
            chosen = np.flatnonzero(key % np.uint64(parts) == i)
            row, at = origin(place[chosen])
            found.append(place[chosen[_later(key[chosen], strings.key(place[chosen], 1), rank[row], at)]])
        found = np.sort(np.concatenate(found))
        row, at = origin(found)
        new = np.flatnonzero(np.diff(found, prepend=-2) != 1)  # neighbours go together
        new = np.union1d(new, np.flatnonzero(np.diff(row, prepend=-1)))
        size = np.diff(np.concatenate([new, [len(found)]]))
        return {"id": ids.take(pa.array(np.concatenate([gone, row[new]]))),
                "start": np.concatenate([start[gone], at[new]]), "count": np.concatenate([count[gone], size])}

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, object]]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += batch.nbytes
            if size >= 2 * _BYTES_AT_ONCE:
                table = pa.Table.from_batches(waiting)
                keys = table["bucket"].to_numpy()
                whole = int(np.searchsorted(keys, keys[-1]))  # the last bucket may go on
                if whole:
                    yield settle(table.slice(0, whole))
                waiting = table.slice(whole).to_batches()
                size = sum(b.nbytes for b in waiting)
        if waiting:
            yield settle(pa.Table.from_batches(waiting))

    kind = shared.schema["id"].dataType.simpleString()
    return map_batches(rows, f"id {kind}, start long, count long", task)


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   length: int = LENGTH, part: int = PART, split_above: int = SPLIT_ABOVE) -> DataFrame:
    """``docs`` with the columns ``kept_bytes`` and ``removed_spans`` added.

    ``removed_spans`` lists the maximal removed byte ranges of the UTF-8 text
    (start, end, start, end, ...), and ``kept_bytes`` is the rest, joined.
    Matches are judged on the texts as given and never cross documents.  A
    NULL text is empty.  Rows without an id stay whole and don't count as
    earlier occurrences.  Rows that repeat an id are the same document.
    """
    id_, text = F.col(id_column), F.col(text_column)
    texts = docs.select(id_.alias("id"), text.alias("text")).filter("id IS NOT NULL")
    anchors = _anchors(texts, length, part)
    shared = anchors.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"), F.min("content").alias("low"), F.max("content").alias("high")).filter("n > 1")
    way = F.when(F.col("low") == F.col("high"), 0).when(F.col("n") <= split_above, 1).otherwise(2)
    marks = anchors.select("id", "anchor").join(shared.select("anchor", way.alias("way")), "anchor").groupBy(
        F.col("id").alias("_marked_id")).agg(*[
            F.collect_set(F.when(F.col("way") == i, F.col("anchor"))).alias(f"_way{i}") for i in range(3)])

    # Both joins are left joins of the same rows, so the documents are dealt out by id only once.
    marked = docs.join(marks, id_ == F.col("_marked_id"), "left").select(
        id_.alias("id"), text.alias("text"), "_way0", "_way1", "_way2")
    later = _later_strings(_shared_runs(marked, length, part), length, part)
    spans = later.groupBy(F.col("id").alias("_later_id")).agg(
        F.collect_list("start").alias("_starts"), F.collect_list("count").alias("_counts"))

    @F.arrow_udf("struct<kept:binary,spans:array<long>>")
    @releasing
    def cut(texts: pa.Array, starts: pa.Array, counts: pa.Array) -> pa.Array:
        out = []
        for text, start, count in zip(utf8(texts), starts, counts):
            if not start.is_valid:
                out.append({"kept": text, "spans": []})
                continue
            begin = start.values.to_numpy()
            ranges = merge_spans(begin, begin + count.values.to_numpy() + length - 1)
            edges = [0, *ranges.tolist(), len(text)]
            out.append({"kept": b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])), "spans": ranges})
        return pa.array(out, pa.struct([("kept", pa.binary()), ("spans", pa.list_(pa.int64()))]))

    joined = docs.join(spans, id_ == F.col("_later_id"), "left").withColumn("_cut", cut(text, "_starts", "_counts"))
    return joined.select(*[F.col(f"`{c}`") for c in docs.columns], F.col("_cut.kept").alias("kept_bytes"),
                         F.col("_cut.spans").alias("removed_spans"))


def kept_text(kept: str | Column) -> Column:
    """Text of ``kept_bytes``, without characters that a removed range cut through."""

    @F.arrow_udf("string")
    @releasing
    def decode(values: pa.Array) -> pa.Array:
        return pa.array([value.decode(errors="ignore") for value in utf8(values)], pa.string())

    return decode(kept)
