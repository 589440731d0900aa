"""Keep-first, null-safe joins, size-checked broadcasts and lookup backfill."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

# Largest row count a derived lookup may have and still be broadcast.  Every
# broadcast in the library is behind a count against such a bound; above it
# the join falls back to a shuffle (or, for key lookups, to inline
# expressions), so a lookup that grows with the data never floods executors.
MAX_BROADCAST_ROWS = 1_000_000
# Largest estimated size of a broadcast side.  Rows of long text can make a
# side under the row bound still too big to copy to every executor.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# Bytes charged per row on top of its values, and per non-text value.
_ROW_OVERHEAD_BYTES = 16
_FIXED_VALUE_BYTES = 8


def _estimated_row_bytes(df: DataFrame) -> Column:
    """Rough in-memory size of a row: text by its byte length, other values fixed."""
    total = F.lit(_ROW_OVERHEAD_BYTES)
    for field in df.schema.fields:
        if isinstance(field.dataType, (StringType, BinaryType)):
            total = total + F.coalesce(F.octet_length(F.col(field.name)), F.lit(0))
        else:
            total = total + F.lit(_FIXED_VALUE_BYTES)
    return total.cast("bigint")


def first_per_key(df: DataFrame, key: str, order_by: str, values: Sequence[str]) -> DataFrame:
    """The values of the row with the smallest ``order_by`` per ``key``.

    Written as a grouped ``min_by`` so the reduction happens map-side before
    the shuffle: a key repeated a million times ships one partial row per
    partition, not a million rows.  The winning row is kept even when its
    values are empty or NULL.  ``order_by`` must be unique within a key.
    """
    ranked = F.struct(F.col(order_by).alias("_o"), *[F.col(v) for v in values])
    best = df.groupBy(key).agg(F.min_by(ranked, F.col(order_by)).alias("_best"))
    return best.select(key, F.col("_best._o").alias(order_by), *[F.col(f"_best.{v}").alias(v) for v in values])


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                      max_bytes: int = MAX_BROADCAST_BYTES) -> tuple[DataFrame, bool]:
    """Mark ``df`` for broadcast only if it is within both broadcast bounds.

    The count and the size estimate are the proof; the scan stops after one
    row more than the bound.  Returns the frame to join with and whether it was
    marked.
    """
    head = df.limit(max_rows + 1)
    n, size = head.agg(F.count(F.lit(1)), F.sum(_estimated_row_bytes(df))).first()
    small = n <= max_rows and (size or 0) <= max_bytes
    return (F.broadcast(df) if small else df), small


def broadcast_fits(frames: dict[str, DataFrame], max_rows: int = MAX_BROADCAST_ROWS,
                   max_bytes: int = MAX_BROADCAST_BYTES) -> dict[str, bool]:
    """Check several join sides against the broadcast bounds in one job.

    A side fits when it has at most ``max_rows`` rows and its estimated size
    is at most ``max_bytes``.  Every side feeds tagged rows into a single
    grouped count and size sum (partial per task, then a tiny shuffle), so
    the check costs one job however many sides there are.
    """
    tagged = None
    for name, df in frames.items():
        part = df.select(F.lit(name).alias("_side"), _estimated_row_bytes(df).alias("_bytes"))
        tagged = part if tagged is None else tagged.unionByName(part)
    sizes = tagged.groupBy("_side").agg(F.count(F.lit(1)).alias("n"), F.sum("_bytes").alias("bytes")).collect()
    found = {r["_side"]: (r["n"], r["bytes"] or 0) for r in sizes}
    return {name: found.get(name, (0, 0))[0] <= max_rows and found.get(name, (0, 0))[1] <= max_bytes
            for name in frames}


def null_safe_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str) -> DataFrame:
    """Equi-join where a NULL key matches a NULL key; the right key is dropped.

    Duplicate keys multiply rows, as in any relational join.
    """
    joined = left.join(right, left[left_key].eqNullSafe(right[right_key]), how)
    return joined.drop(right[right_key])


def with_columns_in_order(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns one after another, so a later one may use an earlier one by name.

    A derived column that tests an earlier result many times (a chain of
    ``when`` branches over a key) then refers to that result as a column
    instead of repeating its whole expression in every branch, which keeps
    the plan small for the optimizer and the generated code.
    """
    for name, column in columns.items():
        df = df.withColumn(name, column)
    return df


def distinct_lookup(df: DataFrame, source: str, derive: Callable[[Column], dict[str, Column]]) -> DataFrame:
    """Distinct values of ``source`` (as ``_src``) with the derived columns.

    ``derive`` returns the columns in order; each may refer to earlier ones
    by name.
    """
    names = df.select(F.col(source).alias("_src")).distinct()
    return with_columns_in_order(names, derive(F.col("_src")))


def join_lookup(df: DataFrame, source: str, lookup: DataFrame, broadcast: bool,
                derive: Callable[[Column], dict[str, Column]]) -> DataFrame:
    """Attach a ``distinct_lookup`` by broadcast, or derive inline when too big."""
    if not broadcast:
        return with_columns_in_order(df, derive(F.col(source)))
    joined = df.join(F.broadcast(lookup), df[source].eqNullSafe(lookup["_src"]), "left")
    return joined.drop("_src")


def aggregate_columns(df: DataFrame, keys: Sequence[str], measures: dict[str, Callable[[Column], Column]],
                      columns: Sequence[str] | None = None, name_column: str = "column_name") -> DataFrame:
    """The same aggregates of every column that is not a key: a row per group and column.

    ``measures`` names the results and builds each one from a column.  One
    aggregation computes them all, so the table is read and shuffled once
    however many columns it has; the groups' few wide rows are turned into rows
    afterwards.  ``columns`` restricts which columns are measured.
    """
    columns = [c for c in df.columns if c not in keys] if columns is None else columns
    wide = df.groupBy(*keys).agg(*[
        F.struct(F.lit(c).alias(name_column), *[measure(F.col(c)).alias(name) for name, measure in measures.items()])
        .alias(f"_column{i}") for i, c in enumerate(columns)])
    rows = F.explode(F.array(*[f"_column{i}" for i in range(len(columns))])).alias("_measured")
    return wide.select(*keys, rows).select(*keys, "_measured.*")
