"""Vectors in whole numbers, and searches of all rows for many queries at once.

A search pairs every block of queries with every block of rows.  Both blocks are
bounded, so a task's memory is too, however large the table is.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicecensus.session import written

ROWS_AT_ONCE = 4096
QUERIES_AT_ONCE = 1024


def quantised(vectors: DataFrame, id_column: str, vector_column: str, scale: int = 256,
              label_column: str | None = None) -> DataFrame:
    """(id, codes[, label]) for every usable vector: components times ``scale``, rounded down.

    Rows without an id or label, and vectors that are NULL or hold a NULL, NaN or
    infinite component, are left out.  Of several rows with one id, the one with
    the smallest codes stays, so that repeated rows count once.
    """
    vector = F.col(vector_column)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    parts = [F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("codes")]
    usable = F.col(id_column).isNotNull() & finite
    if label_column:
        parts.append(F.col(label_column).alias("label"))
        usable &= F.col(label_column).isNotNull()
    rows = vectors.filter(usable).select(F.col(id_column).alias("id"), F.struct(*parts).alias("row"))
    return written(rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "vector-codes")


def search_blocks(rows: DataFrame, queries: DataFrame, task: Callable[[pa.Table, pa.Table], dict[str, object]],
                  schema: str, rows_at_once: int = ROWS_AT_ONCE, queries_at_once: int = QUERIES_AT_ONCE) -> DataFrame:
    """``task(rows, queries)`` for every block of rows with every block of queries.

    Both frames have an ``id``, by which they are dealt into blocks of about the
    given sizes; a block's rows come in the order of their ids.
    """
    row_blocks = -(-rows.count() // rows_at_once) or 1
    query_blocks = -(-queries.count() // queries_at_once) or 1

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int):
        # New names, since queries are often taken from the rows themselves.  Both numbers have the same
        # type on both sides, since equal numbers of other types are shuffled to other partitions.
        return df.toDF(*df.columns).withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).groupBy("row_block", "query_block")

    def run(some: pa.Table, asked: pa.Table) -> pa.Table:
        if len(some) and len(asked):
            return pa.table(task(some.sort_by("id"), asked))
        return pa.table({})

    pairs = dealt(rows, "row_block", row_blocks, "query_block", query_blocks).cogroup(
        dealt(queries, "query_block", query_blocks, "row_block", row_blocks))
    return pairs.applyInArrow(run, schema)


def matrix(column: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """A column of lists as a matrix; short lists are filled with zeros up to the longest one or ``width``."""
    lists = column.combine_chunks()
    size, values = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
    out = np.zeros((len(lists), max(width, size.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < size[:, None]] = values
    return out


def matrices(rows: pa.Table, queries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The codes of both tables with equally many components."""
    a, b = matrix(rows["codes"]), matrix(queries["codes"])
    width = max(a.shape[1], b.shape[1])
    return (a if a.shape[1] == width else matrix(rows["codes"], width),
            b if b.shape[1] == width else matrix(queries["codes"], width))
