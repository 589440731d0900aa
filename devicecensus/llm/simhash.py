"""SimHash near-duplicate groups: documents linked by fingerprints a few bits apart.

1. Each text becomes a 64-bit fingerprint.  From here on the job works on
   distinct fingerprints, so exact copies cost one aggregation row per task.
2. Two fingerprints at most ``d`` bits apart agree on at least ``d`` of ``2 d``
   bit blocks.  Every choice of ``d`` blocks is one table; fingerprints that
   share a table's key meet in one bucket.  No pair can be missed.
3. A bucket with many fingerprints (a family of near copies) is split the same
   way by its remaining bits.  The parts can hold a few thousand different
   fingerprints at most, because so few bits are still free in them.
4. Inside a bucket, each fingerprint has precomputed Hamming distances to a set
   of pivots.  By the triangle inequality two fingerprints can't be nearer than
   their largest difference in these tables, which discards most pairs; the
   rest is verified by the exact distance.  A bucket hands on one link per
   fingerprint (to its group's smallest), not all pairs.
5. The links' connected components are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicecensus.llm.arrow import map_batches, utf8
from devicecensus.operators.graph import connected_components
from devicecensus.session import written

HASH_SEED = 42
N_PIVOTS = 16
# Buckets with more fingerprints are split by their remaining bits.
SPLIT_ABOVE = 512
# Bits per block in that split: with three blocks left open, a part can hold some 2 ** 12 fingerprints.
SPLIT_BITS = 4
_ROWS_AT_ONCE = 200_000
_SHINGLES_AT_ONCE = 500_000


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text: lower-cased (A-Z) words, hashed in overlapping runs.

    A bit is set if it is set in more than half of the runs' hashes, repeats
    included.  A text with fewer words is one run; without words it is zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    joined, digest, ends = b" ".join(words), xxhash.xxh64_intdigest, ends[-n:]
    counts = np.zeros(64, np.int64)
    for i in range(0, n, _SHINGLES_AT_ONCE):
        spans = zip(starts[i:min(n, i + _SHINGLES_AT_ONCE)].tolist(), ends[i:i + _SHINGLES_AT_ONCE].tolist())
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint as a signed 64-bit number) for every row; a NULL text has no words."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, object]]:
        for batch in batches:
            values = [fingerprint(text, shingle_words) for text in utf8(batch.column(1))]
            yield {"id": batch.column(0), "fingerprint": np.array(values, np.uint64).view(np.int64)}

    kind = docs.schema[id_column].dataType.simpleString()
    return map_batches(docs.select(id_column, text_column), f"id {kind}, fingerprint long", task)


def _masks(bits: Sequence[int], blocks: int, open_blocks: int) -> list[int]:
    """Signed masks that leave out every choice of ``open_blocks`` of the blocks of ``bits``."""
    groups = [sum(1 << int(b) for b in part) for part in np.array_split(np.array(bits), blocks)]
    masks = [sum(kept) for kept in combinations(groups, blocks - open_blocks)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _local_groups(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` items the smallest item that the links ``a`` to ``b`` connect it with."""
    label = np.arange(n)
    while True:
        low, new = np.minimum(label[a], label[b]), label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        while not np.array_equal(jumped := new[new], new):
            new = jumped
        if np.array_equal(new, label):
            return label
        label = new


def links_in_buckets(keys: np.ndarray, values: np.ndarray, pivots: np.ndarray, max_bits: int) -> np.ndarray:
    """Links between fingerprints of equal (sorted) keys that are at most ``max_bits`` apart.

    Returns (fingerprint, smallest linked one) pairs that connect what the
    bucket's full list of near pairs connects.
    """
    table = np.bitwise_count(values[:, None] ^ pivots[None, :]).astype(np.int8)
    found_a, found_b = [], []
    first, shift = np.arange(len(values) - 1), 1
    while len(first := first[first + shift < len(values)]) and len(
            first := first[keys[first] == keys[first + shift]]):
        near = first[np.abs(table[first] - table[first + shift]).max(axis=1) <= max_bits]
        near = near[np.bitwise_count(values[near] ^ values[near + shift]) <= max_bits]
        found_a.append(near)
        found_b.append(near + shift)
        shift += 1
    if not found_a:
        return np.empty((0, 2), np.uint64)
    group = _local_groups(len(values), np.concatenate(found_a), np.concatenate(found_b))
    linked = np.flatnonzero(group != np.arange(len(values)))
    return np.unique(np.stack([values[linked], values[group[linked]]], axis=1), axis=0)


def near_links(distinct: DataFrame, max_bits: int = 3, split_above: int = SPLIT_ABOVE) -> DataFrame:
    """(src, dst) links that connect all fingerprints at most ``max_bits`` apart.

    ``distinct`` has the column ``fingerprint`` without repeats.
    """
    fp = F.col("fingerprint")
    if max_bits == 0:
        return distinct.select(fp.alias("src"), fp.alias("dst")).limit(0)
    masks = _masks(range(64), 2 * max_bits, max_bits)
    keyed = distinct.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("band"), fp.bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(masks)])
    ).alias("bucket")).select("fingerprint", "bucket.band", "bucket.key")
    sizes = keyed.groupBy("band", "key").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    shared = written(keyed.join(sizes, ["band", "key"]), "fingerprint-buckets")

    small = shared.filter(F.col("size") <= split_above).select(
        "fingerprint", "band", "key", F.lit(-1).alias("part"), F.lit(0).cast("long").alias("part_key"))
    inner = []
    for mask in masks:
        free = [b for b in range(64) if not (mask >> b) & 1]
        inner.append(_masks(free, max(max_bits + 1, len(free) // SPLIT_BITS), max_bits))
    large = shared.filter(F.col("size") > split_above).select(
        "fingerprint", "band", "key", F.posexplode(F.element_at(F.lit(inner), F.col("band") + 1))).select(
        "fingerprint", "band", "key", F.col("pos").alias("part"), fp.bitwiseAND(F.col("col")).alias("part_key"))

    bucket = ["band", "key", "part", "part_key"]
    rows = small.unionByName(large).repartition(*bucket).select(
        F.xxhash64(*bucket).alias("bucket"), "fingerprint").sortWithinPartitions("bucket", "fingerprint")
    pivots = np.random.default_rng(HASH_SEED).integers(0, 1 << 64, N_PIVOTS, np.uint64)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, object]]:
        def links(keys: np.ndarray, values: np.ndarray) -> dict[str, object]:
            pairs = links_in_buckets(keys, values.view(np.uint64), pivots, max_bits).view(np.int64)
            return {"src": pairs[:, 0], "dst": pairs[:, 1]}

        keys, values = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            values = np.concatenate([values, batch.column(1).to_numpy()])
            if len(keys) >= _ROWS_AT_ONCE:
                whole = int(np.searchsorted(keys, keys[-1]))  # the last bucket may go on
                yield links(keys[:whole], values[:whole])
                keys, values = keys[whole:], values[whole:]
        yield links(keys, values)

    return map_batches(rows, "src long, dst long", task)


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = 3, max_bits: int = 3, split_above: int = SPLIT_ABOVE) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    Documents whose fingerprints are at most ``max_bits`` bits apart are
    linked; ``component_id`` is the smallest id reachable over links, the
    document's own included.  ``fingerprint`` is 16 lower-case hex digits.
    Texts without words (NULL, empty) all have fingerprint zero and are linked
    like any others.  Repeated rows each get their row.  Only the two named
    columns are read.
    """
    marked = written(fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    distinct = written(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(near_links(distinct.select("fingerprint"), max_bits, split_above))
    groups = groups.withColumnRenamed("vertex", "fingerprint").join(distinct, "fingerprint")
    firsts = groups.groupBy("component").agg(F.min("first_id").alias("group_id"))
    linked = groups.join(firsts, "component").select("fingerprint", "group_id")
    names = distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("group_id", "first_id").alias("component_id"))
    return marked.join(written(names, "fingerprint-groups"), "fingerprint").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")
