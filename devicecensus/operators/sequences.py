"""Previous and next row within a key, without putting a whole key in one task.

A window partitioned by the key alone sends all of a key's rows to one task,
so a key holding a third of the rows (a blank serial, say) becomes a third of
the job on one core.  Here the window is partitioned by the key and a
bucket that grows with the order (an hour of the event time, for example).
Each bucket's first and last value are then aggregated (partially, map-side),
and a second window over one row per (key, bucket) hands every bucket the
neighbouring bucket's boundary value.  That second window holds as many rows
per key as the key has buckets, which the time span bounds, not the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def neighbour_within_key(df: DataFrame, key: str, order: Sequence[str], bucket: Column, value: str,
                         out: str, direction: str = "previous") -> DataFrame:
    """Add ``out``: ``value`` of the previous (or next) row of the same key.

    The key must not be NULL.  Rows are ordered by ``order``, which must be
    unique within a key, and ``bucket`` must never decrease along that order.  ``out`` is NULL at a
    key's first (or last) row; ``_has_<out>`` tells that case apart from a
    neighbour whose value is NULL.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    back = direction == "previous"
    step = F.lag if back else F.lead
    ordering = F.struct(*[F.col(c) for c in order])
    rows = df.withColumn("_bk", bucket)
    inside = Window.partitionBy(key, "_bk").orderBy(*order)
    rows = rows.withColumns({
        "_in": step(value).over(inside),
        "_in_has": step(F.lit(1)).over(inside).isNotNull(),
    })
    # The bucket's boundary row: its last row for a previous-row lookup from
    # the next bucket, its first row for a next-row lookup from the previous.
    pick = F.max_by if back else F.min_by
    edges = df.withColumn("_bk", bucket).groupBy(key, "_bk").agg(pick(F.col(value), ordering).alias("_edge"))
    across = Window.partitionBy(key).orderBy("_bk")
    edges = edges.select(
        key, "_bk",
        step("_edge").over(across).alias("_nb"),
        step(F.lit(1)).over(across).isNotNull().alias("_nb_has"))
    # Joined on the window's own partitioning keys, so the rows are not
    # shuffled again; only the one-row-per-bucket side moves.
    joined = rows.join(edges, [key, "_bk"], "left")
    return joined.withColumns({
        out: F.when(F.col("_in_has"), F.col("_in")).otherwise(F.col("_nb")),
        f"_has_{out}": F.col("_in_has") | F.coalesce(F.col("_nb_has"), F.lit(False)),
    }).drop("_bk", "_in", "_in_has", "_nb", "_nb_has")
