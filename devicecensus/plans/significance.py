"""Whether a link between two figures of the schools could be mere chance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devicecensus.functions.conditions import ratio, strict_mean

_DEALS_AT_ONCE = 1000


def _mean_rank(value: Column) -> Column:
    """Rank within the device class; equal values share the mean of their ranks."""
    by_class = Window.partitionBy("asset_class")
    same = F.count(F.lit(1)).over(Window.partitionBy("asset_class", value))
    return F.rank().over(by_class.orderBy(value)) + (same - 1) / 2


def at_risk_link(totals: DataFrame, at_risk: DataFrame, deals: int = 40_000, seed: int = 0) -> DataFrame:
    """Rank correlation of the at-risk share and devices per student for each class, with its p-value.

    The p-value is the share of ``deals`` random deals of the at-risk shares to
    the schools that give a correlation at least as strong.  Tasks share the
    deals; each block of them has its own random numbers, so a seed always gives
    the same result.  A class whose schools don't differ has no correlation.
    """
    risk = at_risk.groupBy(F.col("school_key").alias("_key")).agg(strict_mean(F.col("at_risk_pct")).alias("at_risk"))
    schools = totals.join(risk, F.col("school_key").eqNullSafe(F.col("_key"))).filter(F.col("at_risk").isNotNull())
    schools = schools.withColumn("_access", ratio(F.col("devices"), F.col("students")))
    ranked = schools.select("asset_class", "school_key", _mean_rank(F.col("at_risk")).alias("need"),
                            _mean_rank(F.col("_access")).alias("access"))
    # A few hundred schools at most, in a fixed order.
    classes = ranked.groupBy("asset_class").agg(
        F.count(F.lit(1)).alias("schools"), F.array_sort(F.collect_list(F.struct("school_key", "need", "access"))).alias("all"))
    blocks = classes.select("asset_class", "schools", F.col("all.need").alias("need"), F.col("all.access").alias("access"),
                            F.explode(F.sequence(F.lit(0), F.lit(-(-deals // _DEALS_AT_ONCE) - 1))).alias("block"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                need, access = (np.array(row[name]) - np.mean(row[name]) for name in ("need", "access"))
                size = np.sqrt((need ** 2).sum() * (access ** 2).sum())
                if not size:
                    found.append((None, 0))
                    continue
                dealt = np.random.default_rng((seed, row["block"])).permuted(np.tile(need, (_DEALS_AT_ONCE, 1)), axis=1)
                real = need @ access / size
                found.append((float(real), int((np.abs(dealt @ access / size) >= abs(real) - 1e-9).sum())))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([r for r, _ in found], pa.float64()),
                 pa.array([n for _, n in found], pa.int64())], ["asset_class", "schools", "correlation", "as_strong"])

    dealt = blocks.repartition("asset_class", "block").mapInArrow(
        deal, "asset_class string, schools long, correlation double, as_strong long")
    chance = F.sum("as_strong") / F.lit(-(-deals // _DEALS_AT_ONCE) * _DEALS_AT_ONCE)
    return dealt.groupBy("asset_class").agg(
        F.max("schools").alias("schools"), F.max("correlation").alias("correlation"),
        F.when(F.max("correlation").isNotNull(), chance).alias("p_value"))
