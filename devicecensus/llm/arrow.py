"""Helpers for operators that work on Arrow batches of texts inside Spark tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# ASCII letters lower-cased, digits and all non-ASCII bytes kept, the rest blanks.
_WORD_BYTES = bytes(ord(" ") if b < 0x30 or 0x3A <= b <= 0x40 or 0x5B <= b <= 0x60 or 0x7B <= b <= 0x7F
                    else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased words of letters, digits and non-ASCII characters (UTF-8)."""
    return text.translate(_WORD_BYTES).split()


def utf8(column: pa.Array) -> list[bytes]:
    """A string column's values as UTF-8 bytes; NULL is an empty text."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [value or b"" for value in column.cast(kind).to_pylist()]


_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it


def release_memory() -> None:
    """Give memory that is no longer used back to the system.

    Python workers wait for further tasks, and what they keep is lacking elsewhere
    on the executor.
    """
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def releasing(function: Callable[..., pa.Array]) -> Callable[..., pa.Array]:
    """A function of Arrow arrays that releases memory after every batch."""

    @wraps(function)
    def run(*columns: pa.Array) -> pa.Array:
        try:
            return function(*columns)
        finally:
            release_memory()

    return run


def map_batches(df: DataFrame, schema: str | StructType,
                task: Callable[[Iterator[pa.RecordBatch]], Iterator[dict[str, object]]]) -> DataFrame:
    """``df.mapInArrow`` for tasks that yield dictionaries of columns.

    A task reads the batches of one partition and yields any number of
    column dictionaries (lists, NumPy or Arrow arrays) named as in ``schema``.
    """
    target = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(target)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in task(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[f.name], type=f.type) if not isinstance(columns[f.name], pa.Array)
                 else columns[f.name].cast(f.type) for f in arrow], schema=arrow)
            columns = None
        release_memory()

    return df.mapInArrow(run, target)
