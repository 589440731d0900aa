"""Results follow the input files, also when they are replaced within a session."""

import pytest
from pyspark.sql import functions as F

from devicecensus import catalog
from devicecensus.plans.quality import line_fingerprint

from .conftest import TABLES, normalized


@pytest.mark.parametrize("query", [catalog.asset_fact, catalog.backfill_ship_dates, catalog.laptop_coverage])
def test_replaced_tables_give_the_rows_of_a_fresh_folder(spark, sf0001, tmp_path, query):
    def copy(folder, changed):
        for name in TABLES:
            df = spark.read.parquet(f"{sf0001}/{name}.parquet")
            if changed and name == "devices":
                df = df.withColumn("location_name", F.regexp_replace("location_name", " ES$", " Elementary"))
            if changed and name == "vendor_dates":
                df = df.withColumn("system_ship_date", F.lit("1/2/2013"))
            df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")

    copy(tmp_path / "kept", False)
    before = normalized(query(spark, str(tmp_path / "kept")).collect())
    copy(tmp_path / "kept", True)
    copy(tmp_path / "fresh", True)
    after = normalized(query(spark, str(tmp_path / "kept")).collect())
    assert after == normalized(query(spark, str(tmp_path / "fresh")).collect())
    assert query is catalog.laptop_coverage or after != before


def test_lines_one_microsecond_apart_are_distinct(spark):
    rows = spark.sql("SELECT timestamp_micros(id) AS t, 'x' AS s FROM range(3) UNION ALL SELECT NULL, 'x'")
    assert rows.select(line_fingerprint(rows, ["t", "s"]).alias("d")).distinct().count() == 4


def test_coverage_does_not_read_vendor_dates(spark, sf0001):
    plan = catalog.laptop_coverage(spark, sf0001)._jdf.queryExecution().toString()
    assert "vendor_dates" not in plan and "system_ship_date" not in plan
