"""Vendor lookups in rounds: counts against SQL and by hand, and the reports after the last round."""

import tempfile
from dataclasses import replace
from datetime import datetime

import pytest

from devicecensus import catalog
from devicecensus.plans import reference_sql as ref, reports

from .conftest import assert_same_rows, duck_over

VENDOR = "row_id long, service_tag string, system_ship_date string, looked_up_at timestamp"
LINES = "serial string, location_name string, asset_type string, manufacturer string, shipping_date string"


def test_counts_match_reference_sql(spark, odd_dir):
    assert_same_rows(catalog.vendor_lookup_rounds(spark, odd_dir), duck_over(odd_dir), ref.VENDOR_LOOKUP_ROUNDS)


@pytest.fixture
def small(spark):
    # made-up lookups: B2's second lookup comes earlier in the file, and has a date
    vendor = spark.createDataFrame([
        (5, "A1", "1/2/2014", None), (7, "B2", "unknown", datetime(2018, 3, 1, 9)),
        (2, "B2", "3/4/2015", datetime(2018, 3, 2, 9)), (9, None, "5/6/2016", datetime(2018, 3, 2, 10))], VENDOR)
    # made-up worklist lines: a repeated one, one with a missing date (never filled), one without serial
    lines = spark.createDataFrame([
        (serial, "X ES", "LAPTOP", "DELL", shipped)
        for serial, shipped in [("A1", ""), ("A1", ""), ("A1", None), ("B2", ""), (None, ""), ("C3", "")]], LINES)
    return vendor, lines
