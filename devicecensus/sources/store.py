"""Committed tables: reruns replace a table without deleting anything.

Each write goes to a fresh run folder under the table's folder.  Only when
Spark's own write has finished is a one-row commit record added; readers use
the newest commit.  A run that stops half way leaves an uncommitted folder
that no reader ever sees, so a rerun replaces the table and never mixes or
duplicates rows.  Nothing is ever deleted by the library: old run folders
can be removed by whoever owns the storage, on their own schedule.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager, nullcontext

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

COMMIT_SCHEMA = StructType([
    StructField("run_path", StringType(), False),
    StructField("committed_ms", LongType(), False),
    StructField("run_id", StringType(), False),
    StructField("part", LongType(), True),
])


def write_table(df: DataFrame, base: str, name: str, fmt: str = "parquet", part: int | None = None,
                **options: str) -> str:
    """Write ``df`` as a new run of table ``name`` and commit it; return its path.

    With ``part`` the run replaces only that part of the table (for
    instance one micro-batch's output); other parts stay as committed.
    """
    run_id = uuid.uuid4().hex
    run_path = f"{base.rstrip('/')}/{name}/run-{run_id}"
    df.write.format(fmt).options(**options).save(run_path)
    spark = df.sparkSession
    record = spark.createDataFrame([(run_path, int(time.time() * 1000), run_id, part)], COMMIT_SCHEMA)
    record.coalesce(1).write.parquet(f"{base.rstrip('/')}/{name}/_commits/{run_id}")
    return run_path


@contextmanager
def _open_files(spark: SparkSession, most: int) -> Iterator[None]:
    """Let a task write up to ``most`` parts at once; by default it sorts its rows and writes part by part."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(most + 1))  # a task that has this many files open starts to sort
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_parts(df: DataFrame, base: str, name: str, column: str = "part", fmt: str = "parquet",
                spread: int = 0, **options: str) -> list[int]:
    """Write rows into the parts that ``column`` numbers, and commit these; other parts stay as they are.

    One job writes all parts, each to a folder of its own.  Returns their numbers.
    Rows are gathered by part first.  Where every task has rows of most parts, give
    the number of parts as ``spread``: each task then writes a file for every part,
    and nothing is shuffled or sorted.
    """
    run_id = uuid.uuid4().hex
    run_path = f"{base.rstrip('/')}/{name}/run-{run_id}"
    spark = df.sparkSession
    rows = df if spread else df.hint("rebalance", column)
    with _open_files(spark, spread) if spread else nullcontext():
        rows.write.partitionBy(column).format(fmt).options(**options).save(run_path)
    # The folders' names tell the parts; no written row is read again.
    files = spark.read.format("binaryFile").load(run_path)
    parts = sorted(r[0] for r in files.select(column).distinct().collect()) if column in files.columns else []
    now = int(time.time() * 1000)
    records = [(f"{run_path}/{column}={part}", now, run_id, part) for part in parts]
    spark.createDataFrame(records, COMMIT_SCHEMA).coalesce(1).write.parquet(f"{base.rstrip('/')}/{name}/_commits/{run_id}")
    return parts


def _commits(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Commit records of a table; empty when nothing was committed yet."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(f"{base.rstrip('/')}/{name}/_commits/*")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], COMMIT_SCHEMA)


def current_parts(spark: SparkSession, base: str, name: str) -> list[tuple[int, str]]:
    """(part, path) of the newest committed run of every part, in part order."""
    commits = _commits(spark, base, name).filter(F.col("part").isNotNull())
    newest = commits.groupBy("part").agg(
        F.max_by("run_path", F.struct("committed_ms", "run_id")).alias("run_path")).orderBy("part")
    return [(r["part"], r["run_path"]) for r in newest.collect()]


def read_parts(spark: SparkSession, base: str, name: str, schema: StructType | str,
               parts: Collection[int] | None = None) -> DataFrame:
    """All parts of a partitioned table, or the given ones, each at its newest committed run."""
    paths = [path for part, path in current_parts(spark, base, name) if parts is None or part in parts]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def current_run(spark: SparkSession, base: str, name: str) -> str:
    """Path of the newest committed run of table ``name``."""
    commits = _commits(spark, base, name)
    latest = commits.orderBy(F.desc("committed_ms"), F.desc("run_id")).select("run_path").first()
    if latest is None:
        raise FileNotFoundError(f"table {name} has no committed run under {base}")
    return latest["run_path"]


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet", schema: StructType | None = None,
               **options: str) -> DataFrame:
    """Read the newest committed run of table ``name``."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(current_run(spark, base, name))
