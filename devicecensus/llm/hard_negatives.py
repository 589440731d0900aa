"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

Exact inner products come from packed numbers.  Components are raised above zero,
and several rows' components are put side by side into one wide number, each in a
field with room for the whole sum.  One multiplication with an anchor's component
then serves all these rows, and the sums are read from the fields at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devicecensus.llm.vectors import matrices, quantised, search_blocks
from devicecensus.session import written

# Whole numbers of so many bits are exact in floating point, which multiplies matrices fastest.
_EXACT_BITS = 53
_ANCHORS_TOGETHER = 32


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Each anchor's inner products with all rows (whole numbers, up to 64 bits)."""
    low_a, low_r = int(anchors.min(initial=0)), int(rows.min(initial=0))
    a, r = anchors - low_a, rows - low_r
    field = max(1, (int(a.max(initial=0)) * int(r.max(initial=0)) * a.shape[1]).bit_length())
    fields = max(1, _EXACT_BITS // field)
    number = np.float64 if field * fields <= _EXACT_BITS else np.int64
    raised = low_a * r.sum(axis=1) + low_a * low_r * r.shape[1]
    r = np.pad(r, ((0, -len(r) % fields), (0, 0)))
    packed = sum(r[i::fields] << (i * field) for i in range(fields)).T.astype(number)
    out = np.empty((min(len(a), _ANCHORS_TOGETHER), len(r)), np.int64)
    for first in range(0, len(a), _ANCHORS_TOGETHER):
        some = a[first:first + _ANCHORS_TOGETHER]
        sums = (some.astype(number) @ packed).astype(np.int64)
        for i in reversed(range(fields)):
            out[:len(some), i::fields] = sums >> (i * field)
            sums &= (1 << (i * field)) - 1
        for scores, total in zip(out, low_r * some.sum(axis=1)):
            yield scores[:len(rows)] + raised + total


def _columns(names: tuple[str, ...], found: list[tuple]) -> dict[str, object]:
    return dict(zip(names, map(np.concatenate, zip(*found)))) if found else {}


def _positives_of_block(k: int):
    def task(rows: pa.Table, anchors: pa.Table) -> dict[str, object]:
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        anchor_ids, own = anchors["id"].to_numpy(), anchors["label"].to_numpy()
        found = []
        codes, asked = matrices(rows, anchors)
        for i, score in enumerate(packed_products(asked, codes)):
            same = np.flatnonzero((labels == own[i]) & (ids != anchor_ids[i]))
            same = same[np.argsort(-score[same], kind="stable")[:k]]
            found.append((np.repeat(anchor_ids[i], len(same)), ids[same], score[same]))
        return _columns(("id", "positive_id", "positive_score"), found)

    return task


def _negatives_of_block(k: int, least: int, most: int):
    def task(rows: pa.Table, anchors: pa.Table) -> dict[str, object]:
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        anchor_ids, own = anchors["id"].to_numpy(), anchors["label"].to_numpy()
        positives = anchors["positives"].to_pylist()
        found = []
        codes, asked = matrices(rows, anchors)
        for i, score in enumerate(packed_products(asked, codes)):
            # Whole bounds for the scores, since a hundred times a large score can pass 64 bits.
            lowest = [-(-least * p["positive_score"] // 100) for p in positives[i]]
            other = np.flatnonzero((labels != own[i]) & (score >= min(lowest)))
            other = other[np.argsort(-score[other], kind="stable")]
            for positive, low in zip(positives[i], lowest):
                target = positive["positive_score"]
                hard = other[(score[other] >= low) & (score[other] <= most * target // 100)][:k]
                found.append((np.repeat(anchor_ids[i], len(hard)), np.repeat(positive["positive_id"], len(hard)),
                              np.repeat(target, len(hard)), ids[hard], score[hard]))
        return _columns(("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"), found)

    return task


def _first(found: DataFrame, keys: list[str], score: str, row: str, k: int) -> DataFrame:
    """The ``k`` best rows for each key with their rank, ties to the smaller id."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        least: int = 50, most: int = 95, id_column: str = "vec_id",
                        vector_column: str = "embedding", label_column: str = "label", scale: int = 256) -> DataFrame:
    """Hard negatives for every anchor and each of its best positives.

    Anchors are the rows for which ``is_anchor`` (over the id column) holds.  An
    anchor's positives are the other rows of its label with the largest inner
    products.  A row of another label is a hard negative for a positive if its
    score is from ``least`` to ``most`` percent of the positive's; the largest
    scores are returned (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score).  Ties go to the smaller id.  Scores are exact whole numbers, as
    in ``top_inner_products``, and the same rows take part, if they have a label.
    Anchors without positives, and positives without hard negatives, have no rows.
    """
    rows = quantised(vectors, id_column, vector_column, scale, label_column)
    anchors = rows.withColumnRenamed("id", id_column).filter(is_anchor).withColumnRenamed(id_column, "id")
    kind = rows.schema["id"].dataType.simpleString()
    near = search_blocks(rows, anchors, _positives_of_block(positives),
                         f"id {kind}, positive_id {kind}, positive_score long")
    best = _first(near, ["id"], "positive_score", "positive_id", positives).groupBy("id").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    targets = written(anchors.join(best, "id"), "anchor-positives")
    found = search_blocks(rows, targets, _negatives_of_block(negatives, least, most),
                          f"anchor_id {kind}, positive_id {kind}, positive_score long, negative_id {kind}, "
                          "negative_score long")
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
