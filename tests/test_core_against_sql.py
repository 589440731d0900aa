"""The core pipeline and reports agree with their reference SQL at sf0.01."""

import pytest

from devicecensus import catalog
from devicecensus.plans import reference_sql as ref
from devicecensus.plans.reports import missing_date_share

from .conftest import assert_same_rows, duck_over

CASES = [
    ("backfill_ship_dates", ref.BACKFILL_SHIP_DATES),
    ("prepare_inventory", ref.PREPARE_INVENTORY),
    ("prepare_enrollment", ref.PREPARE_ENROLLMENT),
    ("prepare_at_risk", ref.PREPARE_AT_RISK),
    ("prepare_staff", ref.PREPARE_STAFF),
    ("asset_fact", ref.ASSET_FACT),
    ("device_coverage", ref.DEVICE_COVERAGE),
    ("laptop_coverage", ref.LAPTOP_COVERAGE),
    ("coverage_distribution", ref.COVERAGE_DISTRIBUTION),
    ("age_summary", ref.AGE_SUMMARY),
    ("missing_date_share", ref.MISSING_DATE_SHARE),
    ("age_split", ref.AGE_SPLIT),
    ("old_device_share", ref.OLD_DEVICE_SHARE),
    ("lookup_worklist", ref.LOOKUP_WORKLIST),
    ("inventory_school_keys", ref.INVENTORY_SCHOOL_KEYS),
    ("enrollment_school_keys", ref.ENROLLMENT_SCHOOL_KEYS),
    ("budget_school_keys", ref.BUDGET_SCHOOL_KEYS),
    ("staff_school_keys", ref.STAFF_SCHOOL_KEYS),
    ("school_level_guess", ref.SCHOOL_LEVEL_GUESS),
    ("building_year_lookup", ref.BUILDING_YEAR_LOOKUP),
    ("room_classification", ref.ROOM_CLASSIFICATION),
    ("asset_type_catalog", ref.ASSET_TYPE_CATALOG),
    ("school_key_crosswalk", ref.SCHOOL_KEY_CROSSWALK),
    ("unmatched_inventory_sites", ref.UNMATCHED_INVENTORY_SITES),
    ("dimension_key_collisions", ref.DIMENSION_KEY_COLLISIONS),
    ("date_parse_audit", ref.DATE_PARSE_AUDIT),
    ("duplicate_serials", ref.DUPLICATE_SERIALS),
    ("vendor_lookup_conflicts", ref.VENDOR_LOOKUP_CONFLICTS),
    ("backfill_outcome_by_school", ref.BACKFILL_OUTCOME_BY_SCHOOL),
    ("staff_departments_unmatched", ref.STAFF_DEPARTMENTS_UNMATCHED),
    ("enrollment_grade_check", ref.ENROLLMENT_GRADE_CHECK),
    ("at_risk_trend", ref.AT_RISK_TREND),
    ("manufacturer_mix", ref.MANUFACTURER_MIX),
    ("device_age_histogram", ref.DEVICE_AGE_HISTOGRAM),
    ("coverage_by_level", ref.COVERAGE_BY_LEVEL),
    ("coverage_rank_within_level", ref.COVERAGE_RANK_WITHIN_LEVEL),
    ("worst_covered_schools", ref.WORST_COVERED_SCHOOLS),
    ("at_risk_coverage_regression", ref.AT_RISK_COVERAGE_REGRESSION),
    ("at_risk_quartile_gap", ref.AT_RISK_QUARTILE_GAP),
    ("classroom_device_share", ref.CLASSROOM_DEVICE_SHARE),
    ("modernization_age_gap", ref.MODERNIZATION_AGE_GAP),
    ("aging_flags_by_school", ref.AGING_FLAGS_BY_SCHOOL),
    ("coverage_rollup", ref.COVERAGE_ROLLUP),
    ("school_scorecard", ref.SCHOOL_SCORECARD),
    ("replacement_need_by_school", ref.REPLACEMENT_NEED_BY_SCHOOL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck_over(sf001)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, con, name, sql):
    df = getattr(catalog, name)(spark, sf001)
    assert_same_rows(df, con, sql)


def test_missing_share_of_several_columns(spark):
    fact = spark.createDataFrame(
        [("g", "a", None, "x"), ("g", "a", 1, None), ("g", "a", None, None), ("g", "a", None, "x"), ("g", "b", 1, "x")],
        "asset_group string, school_name string, ship_date int, model string")
    got = missing_date_share(fact, ["g"], {"ship_date": "no_date", "model": "no_model"}).collect()
    assert [tuple(r) for r in got] == [("g", "a", 0.75, 0.5), ("g", "b", 0.0, 0.0)]
