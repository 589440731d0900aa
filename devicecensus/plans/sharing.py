"""How the district's devices and money are shared among its schools.

All reports start from one small table: students and devices for each device
class and school, schools without devices included.  Device lines are counted
before they meet the enrollment, so a school that is listed twice never
multiplies them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devicecensus.functions import rules
from devicecensus.functions.conditions import count_where, ratio, strict_mean, whole_quotient
from devicecensus.plans.reports import with_asset_class


def _per_school(enrollment: DataFrame, lines: DataFrame, students: Column, measures: dict[str, Column]) -> DataFrame:
    """Students and line measures of every school in the enrollment, each summed on its own side first."""
    schools = enrollment.groupBy("school_key").agg(students.alias("students"))
    counted = lines.groupBy(F.col("school_key").alias("_key")).agg(*[m.alias(n) for n, m in measures.items()])
    return schools.join(counted, F.col("school_key").eqNullSafe(F.col("_key")), "left").drop("_key")


def students_and_devices(inventory: DataFrame, enrollment: DataFrame) -> DataFrame:
    """(asset_class, school_key, students, devices) for every class and every school in the enrollment."""
    classes = list(rules.ASSET_CLASSES.values())
    counts = {c: count_where(F.col("asset_class") == F.lit(c)) for c in classes}
    wide = _per_school(enrollment, with_asset_class(inventory), F.sum("enrolled"), counts)
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("asset_class"), F.coalesce(F.col(c), F.lit(0)).alias("devices"))
                               for c in classes])).alias("_class")
    return wide.select("school_key", "students", each).select(
        "_class.asset_class", "school_key", "students", "_class.devices")


def reallocation_balance(totals: DataFrame) -> DataFrame:
    """Each school's fair number of the existing devices by students, and what it has above it.

    Whole devices are shared out by the largest-remainder method in exact
    integers, so the fair numbers add up to the devices there are.
    """
    by_class = Window.partitionBy("asset_class")
    exact = F.sum("devices").over(by_class) * F.col("students")
    everyone = F.nullif(F.sum("students").over(by_class), F.lit(0))
    floored = totals.withColumns({"_rest": exact % everyone, "_whole": whole_quotient(exact, everyone)})
    left_over = F.sum("devices").over(by_class) - F.sum("_whole").over(by_class)
    rank = F.row_number().over(by_class.orderBy(F.desc("_rest"), "school_key"))
    fair = floored.withColumn("fair_devices", F.col("_whole") + (rank <= left_over).cast("int"))
    return fair.select("asset_class", "school_key", "students", "devices", "fair_devices",
                       (F.col("devices") - F.col("fair_devices")).alias("surplus"))


def access_inequality(totals: DataFrame) -> DataFrame:
    """Gini coefficient of devices per student for each class.

    With schools in order of devices per student, the differences between all
    pairs of schools follow from running sums of students and devices.
    """
    earlier = Window.partitionBy("asset_class").orderBy(ratio(F.col("devices"), F.col("students")), "school_key").rowsBetween(
        Window.unboundedPreceding, -1)
    poorer = {c: F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in ("students", "devices")}
    gap = F.col("devices") * poorer["students"] - F.col("students") * poorer["devices"]
    return totals.withColumn("_gap", gap.cast("decimal(38,0)")).groupBy("asset_class").agg(
        F.sum("students").alias("students"), F.sum("devices").alias("devices"),
        F.sum(F.when(F.col("devices") == 0, F.col("students")).otherwise(0)).alias("students_without"),
        F.try_divide(F.sum("_gap").cast("double"), F.sum("students").cast("double") * F.sum("devices")).alias("gini"))


def spend_per_student(inventory: DataFrame, enrollment: DataFrame, at_risk: DataFrame,
                      fund: str = "Title I") -> DataFrame:
    """What each school's devices cost per student, and one fund's part of it."""
    cost = F.col("unit_cost")
    measures = {
        "devices": F.count(F.lit(1)), "priced": F.count(cost), "spend": F.sum(cost),
        "_fund": F.sum(F.when(F.col("funding_source") == F.lit(fund), cost)),
    }
    schools = _per_school(enrollment, inventory, F.sum("enrolled"), measures)
    risk = at_risk.groupBy(F.col("school_key").alias("_risk_key")).agg(strict_mean(F.col("at_risk_pct")).alias("at_risk"))
    zero = {c: F.coalesce(F.col(c), F.lit(0)) for c in measures}
    return schools.withColumns(zero).join(risk, F.col("school_key").eqNullSafe(F.col("_risk_key")), "left").select(
        "school_key", "students", "devices", "priced", "spend",
        ratio(F.col("spend"), F.col("students")).alias("spend_per_student"),
        ratio(F.col("_fund"), F.col("spend")).alias("title_i_share"), "at_risk")


def testing_readiness(inventory: DataFrame, enrollment: DataFrame, groups: tuple[str, ...] = ("LAPTOP", "DESKTOP"),
                      ) -> DataFrame:
    """Tested students per computer at each school, and the sittings a test takes there.

    A school with an unknown number of tested students has no ratio.
    """
    grades = F.col("enrolled_3_12")
    known = F.when(F.count(grades) == F.count(F.lit(1)), F.sum(grades))
    schools = _per_school(enrollment, inventory.filter(F.col("asset_group").isin(*groups)), known,
                          {"computers": F.count(F.lit(1))})
    students, computers = F.col("tested_students"), F.col("computers")
    some = F.nullif(computers, F.lit(0))
    return schools.withColumnRenamed("students", "tested_students").withColumn(
        "computers", F.coalesce("computers", F.lit(0))).select(
        "school_key", "tested_students", "computers", ratio(students, computers).alias("students_per_computer"),
        whole_quotient(students + some - 1, some).alias("sittings"))


def allocate_new_devices(totals: DataFrame, purchase: int | None = None) -> DataFrame:
    """Share out new devices so that the schools where most students share one gain first.

    Every new device goes to the school that then has the most students per
    device; among equals, to the one with more students, then to the smaller key.
    The outcome is found without handing out devices one by one: halving an
    interval finds the ratio down to which schools are served, and the few
    devices left over go to the schools next in line.  ``purchase`` is the number
    of devices per class, by default a tenth of those there are.
    """
    by_class = Window.partitionBy("asset_class")
    students, devices = F.col("students"), F.col("devices")
    schools = totals.select("*", F.collect_list(F.struct("students", "devices")).over(by_class).alias("_all"))
    schools = schools.withColumn("_purchase", F.lit(purchase).cast("bigint") if purchase is not None else whole_quotient(
        F.sum("devices").over(by_class), F.lit(10)))

    def served(students: Column, devices: Column, ratio_above: Column) -> Column:
        """Devices that a school gets while its students per device are above a ratio."""
        return F.greatest(F.ceil(students / ratio_above) - devices, F.lit(0).cast("bigint"))

    def halve(ends: Column, _: Column) -> Column:
        middle = (ends["low"] + ends["high"]) / 2
        given = F.aggregate("_all", F.lit(0).cast("bigint"), lambda n, s: n + served(s["students"], s["devices"], middle))
        enough = given > F.col("_purchase")
        return F.struct(F.when(enough, middle).otherwise(ends["low"]).alias("low"),
                        F.when(enough, ends["high"]).otherwise(middle).alias("high"))

    everyone, without = F.sum("students").over(by_class), F.sum((devices == 0).cast("int")).over(by_class)
    low = everyone / (F.sum("devices").over(by_class) + F.col("_purchase") + 1)
    schools = schools.withColumns({"_low": low, "_high": F.max("students").over(by_class) + 1.0, "_without": without})
    ends = F.aggregate(F.sequence(F.lit(1), F.lit(100)), F.struct(F.col("_low").alias("low"), F.col("_high").alias("high")),
                       halve)
    # Schools without a device come first, so a small purchase may not get beyond them.
    limit = F.when(F.col("_without") >= F.col("_purchase"), float("inf")).otherwise(ends["high"] * (1 + 1e-12))
    schools = schools.withColumn("_limit", limit).withColumn("_given", served(students, devices, F.col("_limit")))
    waiting = F.coalesce(ratio(students, devices + F.col("_given")), F.lit(float("inf")))
    next_in_line = F.row_number().over(by_class.orderBy(waiting.desc(), F.desc("students"), "school_key"))
    left_over = F.col("_purchase") - F.sum("_given").over(by_class)
    new = schools.withColumn("new_devices", F.col("_given") + (next_in_line <= left_over).cast("int"))
    return new.select("asset_class", "school_key", "students", "devices", "new_devices",
                      ratio(students, devices).alias("ratio_before"),
                      ratio(students, devices + F.col("new_devices")).alias("ratio_after"))
