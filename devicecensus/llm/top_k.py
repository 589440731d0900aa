"""Exact search for the vectors with the largest inner products, on a bit-sliced index.

The index of a block of rows holds a bitmap for every bit of every component.  A
query's scores are sums of these bitmaps: each binary digit of a query component
adds the component's bitmaps, shifted by the digit's place.  Full adders made of
bitwise operations sum them for all rows at once.  The result is bit-sliced too.
Going down from its most significant bitmap separates the rows that are surely
among the best from those that are still tied.  What is tied at the end has equal
scores, so the smaller ids win.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devicecensus.llm.vectors import matrices, quantised, search_blocks

# Rows that one index covers.
ROWS_PER_INDEX = 1 << 14


class BitSlicedIndex:
    """Bitmaps of a block of rows (whole numbers, one row per vector).

    A bitmap is one long integer with a bit for every row, the first row lowest.
    """

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.all = (1 << len(codes)) - 1
        above = codes - codes.min(initial=0)
        width = int(above.max(initial=0)).bit_length()
        self.slices = [[_bitmap(part >> bit & 1) for bit in range(width)] for part in above.T]

    def scores(self, query: np.ndarray) -> list[int]:
        """Bitmaps of all rows' scores from the lowest bit up, all scores raised by the same amount."""
        columns: defaultdict[int, list[int]] = defaultdict(list)
        for part, weight in zip(self.slices, query.tolist()):
            # Digits -1, 0 and 1 with as few others than 0 as possible; -1 adds the complement.
            size = abs(weight)
            plus, minus = (3 * size & ~size) >> 1, (size & ~(3 * size)) >> 1
            if weight < 0:
                plus, minus = minus, plus
            for place in range((plus | minus).bit_length()):
                if plus >> place & 1:
                    for bit, rows in enumerate(part, place):
                        columns[bit].append(rows)
                elif minus >> place & 1:
                    for bit, rows in enumerate(part, place):
                        columns[bit].append(self.all ^ rows)
        out: list[int] = []
        while columns:
            bits, carries = columns.pop(len(out), [0]), columns[len(out) + 1]
            while len(bits) > 1:
                a, b, c = bits.pop(), bits.pop(), bits.pop() if bits else 0
                either = a ^ b
                bits.append(either ^ c)
                carries.append(a & b | either & c)
            if not carries:
                del columns[len(out) + 1]
            out += bits
        return out

    def best(self, query: np.ndarray, k: int, allowed: int) -> list[int]:
        """The ``k`` rows with the largest scores among the allowed ones; earlier rows win ties."""
        sure, tied = 0, allowed
        for bits in reversed(self.scores(query)):
            more = sure | tied & bits
            if more.bit_count() <= k:
                sure, tied = more, tied & ~bits
            else:
                tied &= bits
        return [*_first_rows(sure, k), *_first_rows(tied, k - sure.bit_count())]


def _bitmap(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")


def _first_rows(bitmap: int, most: int) -> Iterator[int]:
    while bitmap and most:
        lowest = bitmap & -bitmap
        yield lowest.bit_length() - 1
        bitmap ^= lowest
        most -= 1


def _best_of_block(k: int):
    def task(rows: pa.Table, queries: pa.Table) -> dict[str, object]:
        codes, asked = matrices(rows, queries)
        ids, query_ids = rows["id"].to_numpy(), queries["id"].to_numpy()
        index = BitSlicedIndex(codes)
        query, best, score = [], [], []
        for i, vector in enumerate(asked):
            found = index.best(vector, k, _bitmap(ids != query_ids[i]))
            query += [i] * len(found)
            best += found
            score += (codes[found] @ vector).tolist()
        return {"query_id": query_ids[query], "id": ids[best], "score": np.array(score, np.int64)}

    return task


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id",
                       vector_column: str = "embedding", scale: int = 256) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` rows with the largest inner products with each query.

    Queries are the rows for which ``is_query`` (over the id column) holds, and
    all other rows are searched.  Components count in whole parts of
    ``1 / scale``, so scores are exact whole numbers of up to 64 bits.  Ties go to
    the smaller id.  Unusable vectors take no part, repeated ids count once (see
    ``quantised``), and missing components of shorter vectors are zero.  Fewer
    than ``k`` other rows are all returned; an empty table gives none.
    """
    rows = quantised(vectors, id_column, vector_column, scale)
    queries = rows.withColumnRenamed("id", id_column).filter(is_query).withColumnRenamed(id_column, "id")
    kind = rows.schema["id"].dataType.simpleString()
    found = search_blocks(rows, queries, _best_of_block(k), f"query_id {kind}, id {kind}, score long",
                          rows_at_once=ROWS_PER_INDEX)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_column), "score")
