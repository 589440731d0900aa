"""From raw documents to training data: filter, de-duplicate, decontaminate, encode.

Every stage takes the documents that the stage before kept and returns those it
keeps itself, with the same columns.  The last one returns piece ids instead of
texts.  ``run`` writes each stage's result to the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicecensus.llm.decontaminate import find_items
from devicecensus.llm.queries import held_out
from devicecensus.llm.repeats import kept_text, remove_repeats
from devicecensus.llm.sentence_pieces import sample_pieces
from devicecensus.llm.simhash import near_duplicate_groups
from devicecensus.llm.toxicity import THRESHOLD, fit_toxicity
from devicecensus.session import table_path, written


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` less those whose ``doc_id`` is rejected; documents without an id stay."""
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    model = fit_toxicity(docs, labels.filter(~held_out("doc_id")))
    return docs.filter(model.score("text") < THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id."""
    return _without(docs, near_duplicate_groups(docs).filter("doc_id <> component_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without passages that occur earlier in the corpus."""
    cut = remove_repeats(docs).withColumn("text", F.when(F.col("text").isNotNull(), kept_text("kept_bytes")))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_benchmark_overlap(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    items = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return _without(docs, find_items(docs, items).filter("n_hit > 0"))


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of every document."""
    return docs.select("doc_id", "lang", "source", sample_pieces("text", "doc_id").alias("piece_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_overlap", drop_benchmark_overlap),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
