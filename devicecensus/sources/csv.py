"""CSV exports: header clean-up, blank-versus-missing rules, report output.

Inventory exports mark a missing value with an unquoted empty field or the
text ``NA``, and an empty text with a quoted empty field; free-text columns
may hold commas, quotes and line breaks.  Reports are written back the way
the analysts read them: NULL as ``NA``, empty text as a quoted empty field,
dates as year-month-day.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from devicecensus.functions.text import clean_text

# Stands in for "no null marker" when reading: Spark turns a field equal to
# its nullValue into NULL, and with the default (the empty string) a quoted
# empty field would become NULL too.  No export contains this character.
_NO_NULL_MARKER = "\u0000"


def normalize_headers(names: list[str]) -> list[str]:
    """Arbitrary header texts to unique snake_case names.

    Runs of anything but letters and digits become one underscore, a leading
    digit gains an ``x``, an empty name becomes ``column``, and repeats get
    ``_2``, ``_3``... in order of appearance.
    """
    out: list[str] = []
    used: set[str] = set()
    for raw in names:
        base = re.sub(r"[^0-9a-z]+", "_", (raw or "").strip().lower()).strip("_") or "column"
        if base[0].isdigit():
            base = "x" + base
        name, k = base, 1
        while name in used:
            k += 1
            name = f"{base}_{k}"
        used.add(name)
        out.append(name)
    return out


def read_export_csv(spark: SparkSession, path: str, schema: StructType, multi_line: bool = True) -> DataFrame:
    """Read export CSV files and type them like the declared ``schema``.

    Headers are normalized; the first ``len(schema)`` columns are kept and
    take the schema's names in order.  Text is trimmed of spaces and tabs
    and ``NA`` becomes NULL; other types are cast with ``try_cast``, so a bad
    number is NULL rather than a failed job.  ``multi_line`` reads quoted
    line breaks whole; it makes each file one task, so large exports should
    arrive as many files.
    """
    raw = spark.read.csv(
        path, header=True, inferSchema=False, multiLine=multi_line, quote='"', escape='"',
        nullValue=_NO_NULL_MARKER, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
        mode="PERMISSIVE")
    raw = raw.toDF(*normalize_headers(raw.columns))
    kept = raw.columns[: len(schema.fields)]
    cols = []
    for source, field in zip(kept, schema.fields):
        value = clean_text(F.col(f"`{source}`"))
        if not isinstance(field.dataType, StringType):
            value = value.try_cast(field.dataType)
        cols.append(value.alias(field.name))
    return raw.select(*cols)


def write_report_csv(df: DataFrame, path: str) -> None:
    """Write a report: header, NULL as NA, empty text quoted, ISO dates."""
    (df.write.option("header", True).option("nullValue", "NA").option("emptyValue", '""')
     .option("quote", '"').option("escape", '"').option("dateFormat", "yyyy-MM-dd")
     .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_report_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a report written by ``write_report_csv`` back with its schema."""
    return spark.read.csv(
        path, schema=schema, header=True, nullValue="NA", quote='"', escape='"', multiLine=True,
        dateFormat="yyyy-MM-dd", timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
