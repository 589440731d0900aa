"""Token ids of texts: encoding, and counting documents in flat token files.

A flat token file is nothing but ids, one after another, with an end mark after
each document and no index.  Its blocks are searched for end marks on their own,
a whole block per NumPy comparison, and a task reads only the bytes of its blocks.
What a block can't know is where its first document began and how many came
before; running totals over the blocks' short summaries (a prefix scan) fill that
in, so a document may span any blocks.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devicecensus.llm.arrow import map_batches
from devicecensus.session import written

RANKS_FILE = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT = 50256
# How texts are split before byte pairs are merged; belongs to the rank file.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# White space that the split pattern matches, in runs so long that matching them could exhaust the stack.
_LONG_BLANKS = re.compile(r"[^\S\x1c-\x1f]{50000,}")
TOKENS_PER_BLOCK = 1 << 20


def rank_file(path: str | None = None) -> bytes:
    """Contents of a rank file; by default the one in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's contents (kept by each worker process)."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("texts", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def encode(text: str | None, tokenizer: tiktoken.Encoding) -> np.ndarray:
    """Token ids of a text (16 bits each); none for NULL.

    The split pattern takes a run of white space as one word, less its last
    character if more text follows.  Very long runs are cut out by that rule.
    """
    text, start, ids = text or "", 0, []
    for blanks in _LONG_BLANKS.finditer(text):
        end = blanks.end() - (blanks.end() < len(text))
        ids += tokenizer.encode_ordinary(text[start:blanks.start()])
        ids += tokenizer._encode_single_piece(text[blanks.start():end])
        start = end
    return np.array(ids + tokenizer.encode_ordinary(text[start:]), np.uint16)


def file_system(path: str) -> tuple[FileSystem, str]:
    """Arrow's file system for a path as Spark writes it (not percent-encoded), and the path there."""
    return FileSystem.from_uri(quote(path, safe="/:@"))


def read_token_files(spark: SparkSession, path: str, id_bytes: int = 2) -> DataFrame:
    """(file, block, tokens) of flat token files of any size in a folder.

    Files in a store that Spark can open but Arrow can't are read whole, which
    limits them to 2 GB each.
    """
    size = TOKENS_PER_BLOCK * id_bytes
    files = spark.read.format("binaryFile").load(path)
    block = F.explode(F.sequence(F.lit(0).cast("long"), F.floor(
        F.greatest(F.col("length") - 1, F.lit(0)) / size))).alias("block")
    try:
        for row in files.select("path").take(1):
            file_system(row["path"])
    except (OSError, ValueError, ImportError):
        return files.select("path", "content", block).select(F.col("path").alias("file"), "block", F.expr(
            f"substring(content, cast(block * {size} + 1 AS int), {size})").alias("tokens"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, object]]:
        for batch in batches:
            for file, number in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                store, place = file_system(file)
                with store.open_input_file(place) as stream:
                    yield {"file": [file], "block": [number], "tokens": [stream.read_at(size, number * size)]}

    # The rows are tiny, so only a fixed number of partitions keeps them from being merged into one task.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return map_batches(files.select("path", block).repartition(tasks, "path", "block"),
                       "file string, block long, tokens binary", task)


def count_documents(blocks: DataFrame, end: int = END_OF_DOCUMENT, id_type: str = "<u2") -> DataFrame:
    """(file, document, start, n_tokens) for every document in flat token files.

    ``blocks`` has ``file``, ``block`` (its order in the file) and ``tokens``
    (raw ids).  Documents are numbered from zero in each file, ``start`` is the
    place of the first token, and the end mark is not counted.  Tokens after the
    last end mark are a document too.  Two marks in a row enclose an empty one.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, object]]:
        for batch in batches:
            ids = [np.frombuffer(value or b"", id_type) for value in batch.column(2).to_pylist()]
            yield {"file": batch.column(0), "block": batch.column(1), "size": [len(i) for i in ids],
                   "ends": [np.flatnonzero(i == end) for i in ids]}

    kind = blocks.schema["file"].dataType.simpleString()
    found = written(map_batches(blocks.select("file", F.col("block").cast("long"), "tokens"),
                                f"file {kind}, block long, size long, ends array<long>", task), "token-marks")
    # Only the blocks' summaries go through the windows; the marks are joined to the totals afterwards.
    order = Window.partitionBy("file").orderBy("block")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    totals = found.select("file", "block", "size", F.size("ends").alias("n"), F.try_element_at(
        "ends", F.lit(-1)).alias("mark")).withColumn("offset", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    totals = totals.select(
        "file", "block", "offset", F.lead("block").over(order).isNull().alias("last"),
        F.coalesce(F.max(F.col("mark") + F.col("offset") + 1).over(earlier), F.lit(0)).alias("open"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("number"))
    placed = found.join(totals, ["file", "block"]).withColumn("ends", F.expr("transform(ends, e -> e + offset)"))
    tail = F.col("last") & (F.coalesce(F.try_element_at("ends", F.lit(-1)) + 1, F.col("open")) < F.col("offset") + F.col("size"))
    placed = placed.withColumn("ends", F.when(tail, F.concat("ends", F.array(F.col("offset") + F.col("size"))))
                               .otherwise(F.col("ends")))
    placed = placed.withColumn("starts", F.expr("concat(array(open), transform(ends, e -> e + 1))"))
    return placed.select("file", "number", "starts", F.posexplode("ends").alias("i", "stop")).select(
        "file", (F.col("number") + F.col("i")).alias("document"), F.expr("starts[i]").alias("start"),
        (F.col("stop") - F.expr("starts[i]")).alias("n_tokens"))
