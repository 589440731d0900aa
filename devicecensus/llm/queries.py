"""The text operators applied to whole tables, each a function of ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from devicecensus.llm import (
    alignment, decontaminate, language_id, packing, quality, repeats, sentence_pieces, simhash, top_k, toxicity,
    url_filters)
from devicecensus.session import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def held_out(doc_id: str | Column) -> Column:
    """Whether a document belongs to the quarter whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    return url_filters.filter_urls(_table(spark, tables_dir, "pages"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is worth keeping."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    return quality.judge_quality(docs, quality.train_line_model(docs, labels.filter(~held_out("doc_id"))))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in every document, and how many of its words they cover."""
    found = decontaminate.find_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of toxicity for every document."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.filter(~held_out("doc_id")))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), model.score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing passages that occur earlier in the corpus leaves of every document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    size, left = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"), F.octet_length("kept_bytes")
    return repeats.remove_repeats(docs).select(
        "doc_id", size.alias("n_bytes"), (size - left).alias("n_removed"),
        F.floor(F.size("removed_spans") / 2).alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"))


def sampled_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible random segmentation of every document, checked by decoding it again."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = docs.withColumn("piece_ids", sentence_pieces.sample_pieces("text", "doc_id"))
    decoded = sentence_pieces.decode_pieces("piece_ids")
    return encoded.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"),
                          (decoded == F.coalesce("text", F.lit(""))).alias("lossless"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token ids in rows of equal length, ready for training."""
    return packing.pack_tokens(_table(spark, tables_dir, "documents"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every page by text, markup, address and host."""
    model = language_id.train_text_model(_table(spark, tables_dir, "documents"))
    return language_id.identify_languages(_table(spark, tables_dir, "pages"), model)


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers cut every document, and how usual its links between their tokens are."""
    return alignment.align_tokenizers(_table(spark, tables_dir, "documents"))


def most_similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most similar vectors for every fiftieth one."""
    return top_k.top_inner_products(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
