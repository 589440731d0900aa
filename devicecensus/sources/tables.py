"""Read the input tables with declared schemas and the export's text rules."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from devicecensus.functions.text import clean_text
from devicecensus.session import table_path
from devicecensus.sources import schemas


class MissingColumnError(ValueError):
    """A source lacks a column its declared schema names."""


def read_raw(spark: SparkSession, tables_dir: str, name: str, check_columns: bool = False) -> DataFrame:
    """Read a Parquet table with its declared schema, values as stored.

    With ``check_columns`` the file's own schema (footer metadata only) is
    compared first, so a source without a declared column fails instead of
    reading as all-NULL.
    """
    schema: StructType = schemas.SCHEMAS[name]
    path = table_path(tables_dir, name)
    if check_columns:
        present = set(spark.read.parquet(path).columns)
        missing = [f.name for f in schema.fields if f.name not in present]
        if missing:
            raise MissingColumnError(f"{name} lacks columns {missing}")
    return spark.read.schema(schema).parquet(path)


def clean_text_columns(df: DataFrame, keep_raw: tuple[str, ...] = ()) -> DataFrame:
    """Apply the export rule to every text column except ``keep_raw``."""
    updates = {
        f.name: clean_text(F.col(f.name))
        for f in df.schema.fields
        if isinstance(f.dataType, StringType) and f.name not in keep_raw
    }
    return df.withColumns(updates)


def read_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory lines: the export's first 13 columns, text cleaned."""
    raw = read_raw(spark, tables_dir, "devices").select(*schemas.DEVICE_COLUMNS)
    return clean_text_columns(raw)


def read_vendor_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor lookup rows in file order (row_id), text cleaned."""
    raw = read_raw(spark, tables_dir, "vendor_dates").select("row_id", "service_tag", "system_ship_date")
    return clean_text_columns(raw)


def read_enrollment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_text_columns(read_raw(spark, tables_dir, "enrollment"), keep_raw=("lea_name",))


def read_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_text_columns(read_raw(spark, tables_dir, "budget"), keep_raw=("level_text",))


def read_staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff rows.  The department name stays raw: its rule chain trims last."""
    return clean_text_columns(read_raw(spark, tables_dir, "staff"), keep_raw=("department_name",))


def read_audit_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scans of all audits, text cleaned like the inventory's."""
    return clean_text_columns(read_raw(spark, tables_dir, "audit_scans"))


@dataclass(frozen=True)
class Sources:
    """The five inputs of the equity reports, cleaned and typed."""

    devices: DataFrame
    vendor_dates: DataFrame
    enrollment: DataFrame
    budget: DataFrame
    staff: DataFrame


def read_sources(spark: SparkSession, tables_dir: str) -> Sources:
    return Sources(
        devices=read_devices(spark, tables_dir),
        vendor_dates=read_vendor_dates(spark, tables_dir),
        enrollment=read_enrollment(spark, tables_dir),
        budget=read_budget(spark, tables_dir),
        staff=read_staff(spark, tables_dir),
    )
