"""Jobs that write tables: reruns replace, CSV keeps blanks and NULLs apart,
quarantine accounts for every line, and the full run matches its parts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from devicecensus import catalog
from devicecensus.plans import reference_sql as ref
from devicecensus.sources import schemas
from devicecensus.sources.csv import normalize_headers, read_export_csv, read_report_csv, write_report_csv
from devicecensus.sources.store import read_table, write_table

from .conftest import assert_same_rows, duck_over

CASES = [
    ("ingest_devices", ref.INGEST_DEVICES),
    ("ingest_vendor_dates", ref.INGEST_VENDOR_DATES),
    ("ingest_school_sources", ref.INGEST_SCHOOL_SOURCES),
    ("quarantine_device_rows", ref.QUARANTINE_DEVICE_ROWS),
    ("export_reports_csv", ref.EXPORT_REPORTS_CSV),
    ("tech_equity_report_run", ref.TECH_EQUITY_REPORT_RUN),
    ("dedup_inventory_lines", ref.DEDUP_INVENTORY_LINES),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(catalog, name)(spark, sf001), duck_over(sf001), sql)


def test_rerun_replaces_table(spark):
    base = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    write_table(spark.range(5), base, "t")
    write_table(spark.range(3), base, "t")
    assert read_table(spark, base, "t").count() == 3


def test_uncommitted_run_is_invisible(spark):
    base = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    write_table(spark.range(4), base, "t")
    # a run that stopped before its commit record: files exist, no commit
    spark.range(100).write.parquet(f"{base}/t/run-stopped")
    assert read_table(spark, base, "t").count() == 4


def test_header_names_become_unique_snake_case():
    assert normalize_headers(["Serial #", "Location.Name", "03", "Serial #", ""]) == [
        "serial", "location_name", "x03", "serial_2", "column"]


def test_export_csv_keeps_blank_null_and_na_apart(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    # made-up export lines: unquoted empty (NULL), quoted empty (empty text),
    # NA, padding, a note with a comma, quotes and a line break, a bad number
    with open(os.path.join(folder, "part1.csv"), "w") as fh:
        fh.write('Serial #,Location Name,Asset Type,Manufacturer,Model,Asset Tag,Shipping Date,Status,'
                 'Physical Room Number,Purchase Order,Funding Source,Unit Cost,Last Audit,Notes\n')
        fh.write(',"",NA,  DELL\t,m,t,"3/7/2014",s,r,p,f,12.5,2018-01-02 03:04:05,"a, ""b""\nc"\n')
        fh.write('"X1 ",SITE ES,LAPTOP,HP,,,,,,,,oops,,\n')
    schema = schemas.DEVICES.__class__(schemas.DEVICES.fields[:13])
    rows = read_export_csv(spark, folder, schema).orderBy(F.col("serial").asc_nulls_first()).collect()
    assert rows[0]["serial"] is None and rows[0]["location_name"] == "" and rows[0]["asset_type"] is None
    assert rows[0]["manufacturer"] == "DELL" and rows[0]["unit_cost"] == 12.5
    assert rows[0]["last_audit"] is not None
    assert rows[1]["serial"] == "X1" and rows[1]["model"] is None and rows[1]["unit_cost"] is None


def test_report_csv_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="rep-", dir="/tmp") + "/r"
    df = spark.createDataFrame([("a", "", None, 1.5), (None, "x", "NA text", None)],
                               "k string, e string, n string, v double")
    write_report_csv(df, folder)
    back = read_report_csv(spark, folder, df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_dedup_on_odd_tables_matches_reference_sql(spark, odd_dir):
    assert_same_rows(catalog.dedup_inventory_lines(spark, odd_dir), duck_over(odd_dir), ref.DEDUP_INVENTORY_LINES)
