"""Reports on audits, sharing and completeness: against SQL, and on small tables worked out by hand."""

import math
import random
from datetime import date
from fractions import Fraction

import pytest

from devicecensus import catalog
from devicecensus.operators.relational import aggregate_columns
from devicecensus.plans import audits, quality, sharing, sharing_sql as sql

from .conftest import assert_same_rows, duck_over

CASES = {
    "inventory_completeness_by_school": sql.INVENTORY_COMPLETENESS_BY_SCHOOL,
    "reconcile_inventory_audits": sql.RECONCILE_INVENTORY_AUDITS,
    "inventory_versus_audit": sql.INVENTORY_VERSUS_AUDIT,
    "coverage_change_between_audits": sql.COVERAGE_CHANGE_BETWEEN_AUDITS,
    "device_reallocation_balance": sql.DEVICE_REALLOCATION_BALANCE,
    "device_access_inequality": sql.DEVICE_ACCESS_INEQUALITY,
    "device_spend_per_student": sql.DEVICE_SPEND_PER_STUDENT,
    "testing_readiness_by_school": sql.TESTING_READINESS_BY_SCHOOL,
    "unmatched_staff_share": sql.UNMATCHED_STAFF_SHARE,
    "model_age_profile": sql.MODEL_AGE_PROFILE,
    "ship_date_contradictions": sql.SHIP_DATE_CONTRADICTIONS,
    "device_register": sql.DEVICE_REGISTER,
    "device_life_table": sql.DEVICE_LIFE_TABLE,
}


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, odd_dir, name):
    assert_same_rows(getattr(catalog, name)(spark, odd_dir), duck_over(odd_dir), CASES[name])


def rows(df) -> set[tuple]:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_every_column_in_one_aggregation(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([("a", 1, None), ("a", 5, "x"), (None, 2, "")], "k string, n int, t string")
    got = aggregate_columns(df, ["k"], {"low": lambda c: F.min(c.cast("string")), "known": F.count})
    assert rows(got) == {("a", "n", "1", 2), ("a", "t", "x", 1), (None, "n", "2", 1), (None, "t", "", 1)}
    assert rows(aggregate_columns(df, [], {"known": F.count}, ["n"], "which")) == {("n", 3)}


def test_completeness_keeps_blank_and_missing_apart(spark):
    lines = spark.createDataFrame([("Oak ES", "A1", None), ("Oak ES", "", 2.0), ("OAK ES", None, 3.0), (None, "B", None)],
                                  "location_name string, serial string, unit_cost double")
    assert rows(quality.completeness_by_school(lines)) == {
        ("oak elementary school", "serial", 3, 1, 1, 1 / 3), ("oak elementary school", "unit_cost", 3, 1, 0, 1 / 3),
        (None, "serial", 1, 0, 0, 0.0), (None, "unit_cost", 1, 1, 0, 1.0)}


OLD, NEW = date(2017, 1, 1), date(2018, 1, 1)
SCANS = "scan_id long, audit_date date, serial string, location_name string, asset_type string"


def test_outcomes_of_two_audits(spark):
    scans = spark.createDataFrame([
        (1, OLD, "kept", "Oak ES", "LAPTOP"), (2, NEW, "KEPT", "OAK ES", "LAPTOP (NETBOOK)"),
        (3, OLD, "GONE", "Oak ES", "PRINTER"), (4, NEW, "CAME", None, None),
        (5, OLD, "WENT", "Oak ES", "DESKTOP"), (6, NEW, "WENT", "Oak ES", "DESKTOP"), (7, NEW, "WENT", "Elm MS", "TABLET"),
        (8, OLD, "LOST", None, "DESKTOP"), (9, NEW, "LOST", None, "DESKTOP"),
        (10, OLD, "", "Oak ES", "DESKTOP"), (11, NEW, None, "Oak ES", "DESKTOP"),
        (12, date(2017, 6, 1), "BETWEEN", "Oak ES", "DESKTOP")], SCANS)
    want = {("KEPT", "LAPTOP", "oak", "oak", "kept"), ("GONE", "PRINTER", "oak", None, "missing"),
            ("CAME", None, None, None, "added"), ("WENT", "TABLET", "oak", "elm", "moved"),
            ("LOST", "DESKTOP", None, None, "kept")}
    assert rows(audits.reconcile_audits(scans)) == want
    assert {r[4] for r in rows(audits.reconcile_audits(scans, OLD, OLD))} == {"kept"}


def test_listed_devices_are_found_here_elsewhere_or_nowhere(spark):
    lines = spark.createDataFrame([("A", "oak"), ("a", "oak"), ("A", "elm"), ("B", "oak"), ("C", "oak"), ("D", None),
                                   (None, "oak"), ("", "fir")], "serial string, school_key string")
    scans = spark.createDataFrame([(1, NEW, "a", "Oak ES", ""), (2, NEW, "A", "Oak ES", ""), (3, NEW, "B", None, ""),
                                   (4, NEW, "D", None, ""), (5, OLD, "C", "Oak ES", "")], SCANS)
    assert rows(audits.inventory_versus_audit(lines, scans)) == {
        ("oak", 3, 1, 1, 1, 1, 1 / 3), ("elm", 1, 0, 1, 0, 0, 0.0), (None, 1, 1, 0, 0, 0, 0.0),
        ("fir", 0, 0, 0, 0, 1, None)}


TOTALS = "asset_class string, school_key string, students long, devices long"


def test_fair_shares_add_up_and_ties_follow_the_key(spark):
    totals = spark.createDataFrame([("laptop", "c", 100, 10), ("laptop", "a", 100, 0), ("laptop", "b", 100, 0),
                                    ("ipad", "a", 1, 0), ("ipad", "b", 2, 0)], TOTALS)
    assert rows(sharing.reallocation_balance(totals)) == {
        ("laptop", "a", 100, 0, 4, -4), ("laptop", "b", 100, 0, 3, -3), ("laptop", "c", 100, 10, 3, 7),
        ("ipad", "a", 1, 0, 0, 0), ("ipad", "b", 2, 0, 0, 0)}


def test_inequality_of_known_distributions(spark):
    totals = spark.createDataFrame([
        ("equal", "a", 100, 10), ("equal", "b", 300, 30), ("one has all", "a", 100, 0), ("one has all", "b", 100, 50),
        ("none", "a", 100, 0), ("none", "b", 100, 0)], TOTALS)
    assert rows(sharing.access_inequality(totals)) == {
        ("equal", 400, 40, 0, 0.0), ("one has all", 200, 50, 100, 0.5), ("none", 200, 0, 200, None)}


def test_a_school_listed_twice_keeps_its_spend(spark):
    lines = spark.createDataFrame([("oak", 100.0, "Title I"), ("oak", 300.0, "Local"), ("oak", None, "Title I"),
                                   ("depot", 9.0, "Local")], "school_key string, unit_cost double, funding_source string")
    enrollment = spark.createDataFrame([("oak", 150), ("oak", 50), ("elm", 200)], "school_key string, enrolled long")
    at_risk = spark.createDataFrame([("oak", 0.2), ("oak", 0.4), ("elm", None)], "school_key string, at_risk_pct double")
    got = {r[0]: r[1:] for r in rows(sharing.spend_per_student(lines, enrollment, at_risk))}
    assert got["oak"] == (200, 3, 2, 400.0, 2.0, 0.25, pytest.approx(0.3))
    assert got["elm"] == (200, 0, 0, 0.0, 0.0, None, None) and len(got) == 2


def test_sittings_are_rounded_up(spark):
    lines = spark.createDataFrame([("oak", "LAPTOP")] * 3 + [("elm", "PRINTER")], "school_key string, asset_group string")
    enrollment = spark.createDataFrame([("oak", 4), ("oak", 3), ("elm", 5), ("fir", None)],
                                       "school_key string, enrolled_3_12 long")
    assert rows(sharing.testing_readiness(lines, enrollment)) == {
        ("oak", 7, 3, 7 / 3, 3), ("elm", 5, 0, None, None), ("fir", None, 0, None, None)}


def test_staff_reach_their_school_another_one_or_none(spark):
    staff = spark.createDataFrame([(1, "Oak ES"), (2, "Elm MS"), (3, "Central Payroll"), (4, "Oak ES"), (5, "Oak ES")],
                                  "record_id long, department_name string")
    buildings = spark.createDataFrame([(1, "10"), (2, "10"), (3, "10"), (4, "0900"), (5, None)],
                                      "record_id long, building_code string")
    schools = spark.createDataFrame([("10", "Oak Elementary School", "oak"), ("20", "Elm Middle School", "elm"),
                                     ("10", "Oak Elementary School", "oak")],
                                    "school_code string, school_name string, school_key string")
    assert rows(quality.unmatched_staff_share(staff, buildings, schools)) == {
        ("10", "Oak Elementary School", 3, 1, 1, 1 / 3), ("20", "Elm Middle School", 0, 0, 0, None)}


def handed_out(schools: list[tuple[str, int, int]], purchase: int) -> dict[str, int]:
    """New devices given one by one."""
    given = {key: 0 for key, _, _ in schools}
    for _ in range(purchase):
        def need(school):
            key, students, devices = school
            have = devices + given[key]
            return (-Fraction(students, have) if have else -math.inf, -students, key)
        given[min(schools, key=need)[0]] += 1
    return given


def test_new_devices_equal_giving_them_one_by_one(spark):
    draw = random.Random(3)
    classes = {f"c{i}": [(f"s{j:02}", draw.choice([100, 120, 200, 333, 500]), draw.choice([0, 0, 5, 10, 50, 60, 100]))
                         for j in range(draw.randint(1, 12))] for i in range(12)}
    totals = spark.createDataFrame([(c, *school) for c, schools in classes.items() for school in schools], TOTALS)
    for purchase in (0, 1, 3, 17, 400, None):
        got = {(r["asset_class"], r["school_key"]): r["new_devices"]
               for r in sharing.allocate_new_devices(totals, purchase).collect()}
        for name, schools in classes.items():
            n = sum(devices for _, _, devices in schools) // 10 if purchase is None else purchase
            assert {key: got[name, key] for key, _, _ in schools} == handed_out(schools, n), (name, n, schools)
