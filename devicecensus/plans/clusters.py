"""Grouping near-identical records: duplicate devices and school-name spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devicecensus.functions.text import trim_chars
from devicecensus.operators.graph import connected_components
from devicecensus.plans.events import device_serial


def duplicate_device_clusters(devices_raw: DataFrame) -> DataFrame:
    """Clusters of inventory lines linked by a shared serial or asset tag.

    The graph's vertices are the serial and tag values themselves (a line is
    an edge between its serial and its tag), so the component search runs
    over distinct values; each line then takes its serial's component, or
    its tag's when it has no serial.  Lines with neither link nothing.
    """
    serial = device_serial(F.col("serial"))
    tag = trim_chars(F.col("asset_tag"))
    lines = devices_raw.select(
        F.when(serial != "", serial).alias("serial"), F.when(tag != "", tag).alias("asset_tag"),
        trim_chars(F.col("location_name")).alias("site"))
    s_vertex = F.concat(F.lit("s:"), F.col("serial"))
    t_vertex = F.concat(F.lit("t:"), F.col("asset_tag"))
    linked = lines.filter(F.col("serial").isNotNull() | F.col("asset_tag").isNotNull())
    edges = linked.select(F.coalesce(s_vertex, t_vertex).alias("src"), F.coalesce(t_vertex, s_vertex).alias("dst"))
    components = connected_components(edges)
    member = linked.withColumn("vertex", F.coalesce(s_vertex, t_vertex)).join(components, "vertex")
    clusters = member.groupBy("component").agg(
        F.min("serial").alias("cluster_serial"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("serial").alias("serials"),
        F.count_distinct("asset_tag").alias("asset_tags"),
        F.count_distinct("site").alias("sites"),
    )
    return clusters.filter(F.col("lines") >= 2).select(
        "cluster_serial", "lines", F.col("serials").cast("bigint"), F.col("asset_tags").cast("bigint"),
        F.col("sites").cast("bigint"))


# Level words dropped from the end of a normalized name before comparing.
LEVEL_SUFFIXES = ["es", "ms", "hs", "ec", "shs", "jhs", "elementary school", "middle school", "high school",
                  "education campus"]


def name_norm(name: Column) -> Column:
    """Lower-case, trim, one space per white-space run, final level word removed."""
    spaced = F.trim(F.regexp_replace(F.lower(name), "[\\s\\u00a0]+", " "))
    suffix = "|".join(sorted(LEVEL_SUFFIXES, key=len, reverse=True))
    return F.regexp_replace(spaced, f" (?:{suffix})$", "")


def _deletion_variants(column: str) -> Column:
    """Every string made by deleting one character of ``column`` (none if empty)."""
    c = f"`{column}`"
    return F.expr(
        f"CASE WHEN length({c}) = 0 THEN array() ELSE "
        f"transform(sequence(1, length({c})), i -> concat(substring({c}, 1, i - 1), substring({c}, i + 1))) END")


def fuzzy_school_name_groups(names: DataFrame, max_distance: int = 2) -> DataFrame:
    """Group raw names whose normalized forms are within edit distance 2, transitively.

    ``names`` has (source, raw_name).  Candidate pairs come from shared
    deletion variants (two strings within distance k share a string made by
    at most k deletions from each), so no pair of names is compared unless
    it can be within the distance; every candidate is then verified with
    ``levenshtein``.  Linked norms form groups by connected components.
    """
    normed = names.select("source", "raw_name", name_norm(F.col("raw_name")).alias("norm"))
    norms = normed.select("norm").distinct().filter(F.col("norm").isNotNull())
    drop1 = norms.select("norm", F.explode(_deletion_variants("norm")).alias("v1"))
    drop2 = drop1.select("norm", F.explode(_deletion_variants("v1")).alias("variant"))
    variants = (norms.select("norm", F.col("norm").alias("variant"))
                .unionByName(drop1.select("norm", F.col("v1").alias("variant")))
                .unionByName(drop2)).distinct()
    a, b = variants.alias("a"), variants.alias("b")
    candidates = a.join(b, (F.col("a.variant") == F.col("b.variant")) & (F.col("a.norm") < F.col("b.norm"))) \
        .select(F.col("a.norm").alias("src"), F.col("b.norm").alias("dst")).distinct()
    links = candidates.filter(F.levenshtein("src", "dst", max_distance) >= 0)
    loops = norms.select(F.col("norm").alias("src"), F.col("norm").alias("dst"))
    groups = connected_components(links.unionByName(loops))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    grouped = groups.join(sizes, "component").select(
        F.col("vertex").alias("norm"), F.col("component").alias("group_norm"), "group_size")
    return normed.join(grouped, "norm", "left").select("source", "raw_name", "norm", "group_norm", "group_size")
