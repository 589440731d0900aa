"""Packing token ids of documents into rows of equal length for training.

Each task packs its own documents.  Texts longer than a row are split into full
rows and a rest, so nothing is lost.  The rests are placed in order of falling
length, each into the fullest row that still has room (best-fit decreasing).  A
tree over the possible amounts of free room finds that row in a few steps.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from devicecensus.llm.arrow import map_batches
from devicecensus.llm.tokens import END_OF_DOCUMENT, encode, encoding, rank_file

ROW_TOKENS = 2048
# Tokens that a task packs together (16 MB of ids).
TOKENS_AT_ONCE = 8_000_000


def best_fit(sizes: Sequence[int], capacity: int) -> list[int]:
    """The bin of each item: largest items first, each into the fullest bin with room for it."""
    leaves = 1 << capacity.bit_length()
    tree = [0] * (2 * leaves)  # bins in each range of free room
    open_bins: list[list[int]] = [[] for _ in range(leaves)]
    place, bins = [0] * len(sizes), 0

    def change(room: int, by: int) -> None:
        node = room + leaves
        while node:
            tree[node] += by
            node >>= 1

    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[item]
        node = size + leaves
        if not tree[node]:  # go up until a larger range to the right has a bin, then down to its smallest
            while node > 1 and (node & 1 or not tree[node + 1]):
                node >>= 1
            node = node + 1 if node > 1 else 0
            while 0 < node < leaves:
                node = 2 * node if tree[2 * node] else 2 * node + 1
        if node:
            room = node - leaves
            place[item] = open_bins[room].pop()
            change(room, -1)
        else:
            room, place[item], bins = capacity, bins, bins + 1
        if room > size:
            open_bins[room - size].append(place[item])
            change(room - size, 1)
    return place


def pack_tokens(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", row_tokens: int = ROW_TOKENS,
                ranks: str | None = None, pad: int = END_OF_DOCUMENT) -> DataFrame:
    """Rows of ``row_tokens`` token ids, with what is needed to tell their documents apart.

    ``token_ids`` and ``positions`` are 16-bit little-endian numbers; positions
    start again at zero with every segment.  ``segment_ends`` holds the cumulative
    segment lengths from zero on, so padding starts at its last entry.  Segment
    ``i`` belongs to document ``ids[i]`` from its token ``offsets[i]`` on.  Every
    token of every text is in exactly one segment and ends with an end mark;
    NULL and empty texts have the end mark only.  Only the two named columns are
    read, and repeated rows are packed each.
    """
    content = rank_file(ranks)

    def pack(ids: pa.Array, tokens: list[np.ndarray], first: int) -> dict[str, object]:
        segments = [(doc, at, min(row_tokens, len(some) - at)) for doc, some in enumerate(tokens)
                    for at in range(0, len(some), row_tokens)]
        rows: dict[int, list[int]] = {}
        for segment, row in enumerate(best_fit([s[2] for s in segments], row_tokens)):
            rows.setdefault(row, []).append(segment)
        out: dict[str, list] = {n: [] for n in ("row", "token_ids", "positions", "segment_ends", "offsets")}
        owners, counts = [], [0]
        count = np.arange(row_tokens, dtype="<u2")
        for row, members in rows.items():
            parts = [segments[i] for i in members]
            sizes = [size for _, _, size in parts]
            rest = row_tokens - sum(sizes)
            out["row"].append(first + row)
            out["token_ids"].append(b"".join(
                [tokens[doc][at:at + size].tobytes() for doc, at, size in parts]
                + [np.full(rest, pad, "<u2").tobytes()]))
            out["positions"].append(b"".join([count[:size].tobytes() for size in [*sizes, rest]]))
            out["segment_ends"].append(np.cumsum([0, *sizes]))
            out["offsets"].append([at for _, at, _ in parts])
            owners += [doc for doc, _, _ in parts]
            counts.append(len(owners))
        return out | {"ids": pa.ListArray.from_arrays(pa.array(counts, pa.int32()), ids.take(pa.array(owners)))}

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, object]]:
        tokenizer = encoding(content)
        first = TaskContext.get().partitionId() << 33  # row numbers are unique over all tasks
        ids, tokens, size = [], [], 0
        for batch in batches:
            for i, text in enumerate(batch.column(1)):
                tokens.append(np.append(encode(text.as_py(), tokenizer), np.uint16(END_OF_DOCUMENT)))
                size += len(tokens[-1])
                ids.append(batch.column(0).slice(i, 1))
                if size >= TOKENS_AT_ONCE:
                    packed = pack(pa.concat_arrays(ids), tokens, first)
                    first += len(packed["row"])
                    yield packed
                    ids, tokens, size = [], [], 0
        if tokens:
            yield pack(pa.concat_arrays(ids), tokens, first)

    kind = docs.schema[id_column].dataType.simpleString()
    return map_batches(docs.select(id_column, text_column), "row long, token_ids binary, positions binary, "
                       f"segment_ends array<int>, ids array<{kind}>, offsets array<long>", task)
