"""Named queries: each takes a session and a folder of input tables.

These are the library's runnable entry points.  Each reads the Parquet
tables it needs from ``tables_dir`` with declared schemas and returns a
lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicecensus.plans import (
    analysis, audits, clusters, estimates, events, jobs, lookups, merges, models, prepare, quality, register, reports,
    sharing, significance, vendor_rounds)
from devicecensus.sources.store import read_parts, read_table, write_parts, write_table
from devicecensus.session import checkpoint_root, table_path, work_dir, written
from devicecensus.streaming import jobs as streaming
from devicecensus.sources.tables import clean_text_columns, read_audit_scans, read_devices, read_raw, read_sources


def _fact(spark: SparkSession, tables_dir: str, reused: bool = False, dates: bool = True) -> DataFrame:
    """The device fact; written to the working folder when a query reads it more than once."""
    fact = prepare.build_fact(read_sources(spark, tables_dir), dates=dates)
    return written(fact, "device_fact") if reused else fact


def _inventory(spark: SparkSession, tables_dir: str, dates: bool = True) -> DataFrame:
    return prepare.build_inventory(read_sources(spark, tables_dir), dates=dates)


def _enrollment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.prepare_enrollment(read_sources(spark, tables_dir).enrollment)


# --- preparation ------------------------------------------------------------

def backfill_ship_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = read_sources(spark, tables_dir)
    out = prepare.backfill_ship_dates(src.devices, src.vendor_dates)
    return out.select("serial", "location_name", "asset_type", "manufacturer", "shipping_date", "room", "ship_date")


def prepare_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = read_sources(spark, tables_dir)
    out = prepare.prepare_inventory(prepare.backfill_ship_dates(src.devices, src.vendor_dates))
    return out.select("serial", "school_name", "school_key", "asset_group", "manufacturer", "level",
                      "modernized_year", "classroom", "ship_date", "over3", "over4")


def prepare_enrollment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.prepare_enrollment(read_sources(spark, tables_dir).enrollment)


def prepare_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.prepare_at_risk(read_sources(spark, tables_dir).budget)


def prepare_staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.prepare_staff(read_sources(spark, tables_dir).staff)


def asset_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The device-level fact table, as stored for the reports."""
    return written(_fact(spark, tables_dir).select(*prepare.FACT_COLUMNS), "asset_fact")


# --- reports ----------------------------------------------------------------

def device_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.device_coverage(_fact(spark, tables_dir, dates=False))


def laptop_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many people share each laptop at each school."""
    return reports.class_coverage(reports.device_coverage(_fact(spark, tables_dir, dates=False)), "laptop")


def coverage_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.coverage_distribution(reports.device_coverage(_fact(spark, tables_dir, dates=False)))


def age_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.age_summary(_fact(spark, tables_dir))


def missing_date_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.missing_date_share(_fact(spark, tables_dir))


def age_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.age_split(_fact(spark, tables_dir))


def old_device_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.old_device_share(_fact(spark, tables_dir))


# --- per-value lookups -----------------------------------------------------

def inventory_school_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.inventory_school_keys(read_raw(spark, tables_dir, "devices"))


def enrollment_school_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.enrollment_school_keys(read_raw(spark, tables_dir, "enrollment"))


def budget_school_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.budget_school_keys(read_raw(spark, tables_dir, "budget"))


def staff_school_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.staff_school_keys(read_raw(spark, tables_dir, "staff"))


def school_level_guess(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.school_level_guess(read_raw(spark, tables_dir, "devices"))


def building_year_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.building_year_lookup(read_raw(spark, tables_dir, "devices"))


def room_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.room_classification(read_raw(spark, tables_dir, "devices"))


def asset_type_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.asset_type_catalog(read_raw(spark, tables_dir, "devices"))


# --- data quality ----------------------------------------------------------

def school_key_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = read_sources(spark, tables_dir)
    return quality.school_key_crosswalk(
        prepare.build_inventory(src, dates=False), prepare.prepare_enrollment(src.enrollment),
        prepare.prepare_at_risk(src.budget), lookups.staff_school_keys(read_raw(spark, tables_dir, "staff")))


def unmatched_inventory_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = read_sources(spark, tables_dir)
    return quality.unmatched_inventory_sites(prepare.build_inventory(src, dates=False), prepare.prepare_enrollment(src.enrollment))


def dimension_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = read_sources(spark, tables_dir)
    return quality.dimension_key_collisions(prepare.prepare_enrollment(src.enrollment),
                                            prepare.prepare_at_risk(src.budget))


def date_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.date_parse_audit(read_raw(spark, tables_dir, "devices"))


def duplicate_serials(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_serials(read_raw(spark, tables_dir, "devices"))


def vendor_lookup_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.vendor_lookup_conflicts(read_raw(spark, tables_dir, "vendor_dates"))


def backfill_outcome_by_school(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = read_sources(spark, tables_dir)
    named = prepare.join_site_names(prepare.backfill_ship_dates(src.devices, src.vendor_dates))
    return quality.backfill_outcome_by_school(named)


def staff_departments_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.staff_departments_unmatched(
        lookups.staff_school_keys(read_raw(spark, tables_dir, "staff")),
        prepare.prepare_enrollment(read_sources(spark, tables_dir).enrollment))


def enrollment_grade_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.enrollment_grade_check(read_sources(spark, tables_dir).enrollment)


def at_risk_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.at_risk_trend(read_sources(spark, tables_dir).budget)


def manufacturer_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.manufacturer_mix(_inventory(spark, tables_dir, dates=False))


def device_age_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.device_age_histogram(_inventory(spark, tables_dir))


# --- analyses ----------------------------------------------------------------

def coverage_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.coverage_by_level(reports.device_coverage(_fact(spark, tables_dir, dates=False)))


def coverage_rank_within_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.coverage_rank_within_level(reports.device_coverage(_fact(spark, tables_dir, dates=False)))


def worst_covered_schools(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.worst_covered_schools(reports.device_coverage(_fact(spark, tables_dir, dates=False)))


def at_risk_coverage_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.at_risk_coverage_regression(reports.device_coverage(_fact(spark, tables_dir, dates=False)))


def at_risk_quartile_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.at_risk_quartile_gap(reports.device_coverage(_fact(spark, tables_dir, dates=False)))


def classroom_device_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.classroom_device_share(_fact(spark, tables_dir, dates=False))


def modernization_age_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.modernization_age_gap(_fact(spark, tables_dir))


def aging_flags_by_school(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.aging_flags_by_school(_fact(spark, tables_dir))


def coverage_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.coverage_rollup(_fact(spark, tables_dir, dates=False))


def replacement_need_by_school(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices each school must add per class to reach its class's median coverage."""
    return analysis.replacement_need(_fact(spark, tables_dir))


def school_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact = _fact(spark, tables_dir, reused=True)
    return analysis.school_scorecard(
        fact, reports.device_coverage(fact), reports.age_summary(fact), reports.missing_date_share(fact),
        reports.old_device_share(fact))


def lookup_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The devices to look up on the vendor's site; also written as a CSV file with a header."""
    devices = read_devices(spark, tables_dir)
    jobs.write_lookup_worklist(devices, work_dir(spark, "lookup_worklist"))
    return reports.lookup_worklist(devices)


# --- audits, sharing and completeness ----------------------------------------

def inventory_completeness_by_school(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of missing values in every inventory column, per school."""
    return quality.completeness_by_school(read_devices(spark, tables_dir))


def reconcile_inventory_audits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every device between the first and the last audit.

    The devices that went missing are also written as a table to follow up.
    """
    base = work_dir(spark, "audit_reconciliation")
    write_table(audits.reconcile_audits(read_audit_scans(spark, tables_dir)), base, "outcomes")
    outcomes = read_table(spark, base, "outcomes")
    write_table(outcomes.filter("outcome = 'missing'"), base, "missing_devices")
    return outcomes


def inventory_versus_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each school's listed devices the last audit found there, elsewhere or nowhere."""
    return audits.inventory_versus_audit(_inventory(spark, tables_dir, dates=False), read_audit_scans(spark, tables_dir))


def coverage_change_between_audits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in people per device from the first to the last audit."""
    src = read_sources(spark, tables_dir)
    return audits.coverage_change(
        read_audit_scans(spark, tables_dir), prepare.prepare_enrollment(src.enrollment),
        prepare.prepare_at_risk(src.budget), prepare.prepare_staff(src.staff))


def _students_and_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sharing.students_and_devices(_inventory(spark, tables_dir, dates=False), _enrollment(spark, tables_dir))


def device_reallocation_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each school's fair number of the existing devices, and what it has above it."""
    return sharing.reallocation_balance(_students_and_devices(spark, tables_dir))


def device_access_inequality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unequally each class of devices is spread over the students."""
    return sharing.access_inequality(_students_and_devices(spark, tables_dir))


def device_spend_per_student(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was paid for each school's devices per student, beside its at-risk share."""
    return sharing.spend_per_student(
        _inventory(spark, tables_dir, dates=False), _enrollment(spark, tables_dir),
        prepare.prepare_at_risk(read_sources(spark, tables_dir).budget))


def testing_readiness_by_school(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many students in tested grades share a computer, and how many sittings a test takes."""
    return sharing.testing_readiness(_inventory(spark, tables_dir, dates=False), _enrollment(spark, tables_dir))


def unmatched_staff_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each school's staff whose department name leads to no school."""
    src = read_sources(spark, tables_dir)
    schools = prepare.prepare_enrollment(src.enrollment, names=True)
    return quality.unmatched_staff_share(src.staff, read_raw(spark, tables_dir, "staff_buildings"), schools)


def model_age_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of ship years and number of schools for each device model."""
    return analysis.model_age_profile(_inventory(spark, tables_dir), _enrollment(spark, tables_dir))


def ship_date_contradictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices that were in use before their recorded ship date."""
    src = read_sources(spark, tables_dir)
    return quality.ship_date_contradictions(
        prepare.backfill_ship_dates(src.devices, src.vendor_dates), read_raw(spark, tables_dir, "device_moves"),
        read_raw(spark, tables_dir, "audit_scans"))


def new_device_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share out new devices so that the schools where most students share one gain first."""
    return sharing.allocate_new_devices(_students_and_devices(spark, tables_dir))


def at_risk_link_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the link between at-risk share and devices per student could be mere chance."""
    return significance.at_risk_link(_students_and_devices(spark, tables_dir),
                                     prepare.prepare_at_risk(read_sources(spark, tables_dir).budget))


def device_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per device from all sources, stored as a table.

    Devices that were seen but that the inventory doesn't list are also written, to follow up.
    """
    src, base = read_sources(spark, tables_dir), work_dir(spark, "device_register")
    write_table(register.device_register(
        prepare.backfill_ship_dates(src.devices, src.vendor_dates), read_raw(spark, tables_dir, "audit_scans"),
        read_raw(spark, tables_dir, "device_moves")), base, "register")
    devices = read_table(spark, base, "register")
    write_table(devices.filter("NOT listed"), base, "unlisted_devices")
    return devices


def device_life_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each device group retired at each age within a year."""
    src = read_sources(spark, tables_dir)
    return register.device_life_table(prepare.backfill_ship_dates(src.devices, src.vendor_dates),
                                      read_raw(spark, tables_dir, "device_moves"))


# --- jobs that write tables -------------------------------------------------
# Each run writes under a fresh folder below the session's checkpoint root.

def ingest_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.ingest_devices(spark, tables_dir, work_dir(spark, "ingest_devices"))


def ingest_vendor_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.ingest_vendor_dates(spark, tables_dir, work_dir(spark, "ingest_vendor_dates"))


def ingest_school_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.ingest_school_sources(spark, tables_dir, work_dir(spark, "ingest_school_sources"))


def quarantine_device_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.quarantine_device_rows(read_devices(spark, tables_dir), work_dir(spark, "quarantine"))


def dedup_inventory_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.dedup_inventory_lines(read_raw(spark, tables_dir, "devices"), work_dir(spark, "distinct_devices"))


def export_reports_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact = _fact(spark, tables_dir, reused=True)
    frames = {
        "device_coverage": reports.device_coverage(fact),
        "age_summary": reports.age_summary(fact),
        "missing_date_share": reports.missing_date_share(fact),
        "age_split": reports.age_split(fact),
        "old_device_share": reports.old_device_share(fact),
    }
    return jobs.export_reports_csv(spark, frames, work_dir(spark, "report_csv"))


def tech_equity_report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.tech_equity_report_run(spark, tables_dir, work_dir(spark, "equity_run"))


def vendor_lookup_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Progress of the vendor lookups by day; also writes each day's open worklist and age reports."""
    lookups_made = clean_text_columns(read_raw(spark, tables_dir, "vendor_dates"))
    return vendor_rounds.work_off_lookups(
        reports.lookup_worklist(read_devices(spark, tables_dir)), lookups_made, _fact(spark, tables_dir, dates=False),
        work_dir(spark, "vendor_lookup_rounds"))


# --- the device event feed and upserts -----------------------------------

def _moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, tables_dir, "device_moves")


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.late_event_report(_moves(spark, tables_dir))


def site_transfer_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.site_transfer_matrix(_moves(spark, tables_dir))


def site_counts_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.site_counts_as_of(read_raw(spark, tables_dir, "devices"), _moves(spark, tables_dir))


def merge_device_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-location table, upserted quarter by quarter of delivery."""
    base, serial = work_dir(spark, "device_locations"), events.device_serial(F.col("serial"))
    for batch in merges.time_batches(_moves(spark, tables_dir).filter("serial IS NOT NULL"), "received_at", 3):
        merges.merge_batch(spark, base, "device_locations", events.LOCATION_SCHEMA, batch, serial, "serial",
                           events.merge_current_locations)
    return read_parts(spark, base, "device_locations", events.LOCATION_SCHEMA)


def device_location_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The site history, kept up to date quarter by quarter of delivery.

    A late event can split or join intervals anywhere, so the events are kept
    beside the histories, and both are rewritten only where a batch has devices.
    """
    base, serial = work_dir(spark, "location_history"), events.device_serial(F.col("serial"))
    for batch in merges.time_batches(_moves(spark, tables_dir).filter("serial IS NOT NULL"), "received_at", 3):
        # The merge looks for the batch's parts first; what it needs is kept, so that the feed is read once a batch.
        batch = batch.select("event_id", "serial", "to_location", "event_time").persist(StorageLevel.MEMORY_AND_DISK)
        touched = merges.merge_batch(spark, base, "site_events", events.SITE_EVENT_SCHEMA, batch, serial, "serial",
                                     events.merge_site_events)
        batch.unpersist()
        history = events.location_history(read_parts(spark, base, "site_events", events.SITE_EVENT_SCHEMA, touched))
        write_parts(history.withColumn("part", merges.part_of(F.col("serial"))), base, "location_history")
    return read_parts(spark, base, "location_history", events.HISTORY_SCHEMA)


def coverage_excluding_retired(spark: SparkSession, tables_dir: str) -> DataFrame:
    locations = events.current_locations(events.device_events(_moves(spark, tables_dir)))
    return events.coverage_excluding_retired(_fact(spark, tables_dir), locations)


def merge_vendor_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lookup table, merged month by month of lookup runs."""
    base = work_dir(spark, "vendor_lookups")
    for batch in merges.time_batches(read_raw(spark, tables_dir, "vendor_dates"), "looked_up_at", 1):
        merges.merge_batch(spark, base, "vendor_lookups", merges.VENDOR_SCHEMA, batch, F.col("service_tag"),
                           "service_tag", merges.merge_vendor_lookups)
    return read_parts(spark, base, "vendor_lookups", merges.VENDOR_SCHEMA)


def merge_inventory_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current device table after merging the export."""
    base = work_dir(spark, "current_devices")
    with_serial, without = merges.split_export(read_devices(spark, tables_dir))
    write_table(without, base, "devices_without_serial")
    merges.merge_batch(spark, base, "current_devices", merges.EXPORT_SCHEMA, with_serial, F.col("serial"), "serial",
                       merges.merge_inventory_export)
    return read_parts(spark, base, "current_devices", merges.EXPORT_SCHEMA)


# --- streaming ------------------------------------------------------------
# The input table file is the stream source; progress and outputs live in a
# fresh folder per run below the checkpoint root.

def _stream_dirs(spark: SparkSession, purpose: str) -> tuple[str, str]:
    base = work_dir(spark, purpose)
    return base + "/out", base + "/checkpoint"


def stream_devices_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, cp = _stream_dirs(spark, "stream_devices")
    return streaming.stream_devices_ingest(spark, streaming.single_file_source(table_path(tables_dir, "devices")),
                                           out, cp)


def stream_moves_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, cp = _stream_dirs(spark, "stream_moves")
    return streaming.stream_moves_dedup(spark, streaming.single_file_source(table_path(tables_dir, "device_moves")),
                                        out, cp)


def stream_site_device_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, cp = _stream_dirs(spark, "stream_site_counts")
    return streaming.stream_site_device_counts(
        spark, streaming.single_file_source(table_path(tables_dir, "devices")), out, cp)


def stream_daily_moves_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, cp = _stream_dirs(spark, "stream_daily_moves")
    return streaming.stream_daily_moves_by_site(
        spark, streaming.single_file_source(table_path(tables_dir, "device_moves")), out, cp)


# --- estimates, samples, clusters and models ---------------------------------

def approx_distinct_serials_per_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_distinct_serials_per_site(read_raw(spark, tables_dir, "devices"))


def approx_ship_date_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_ship_date_percentiles(_inventory(spark, tables_dir))


def approx_top_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_top_models(read_raw(spark, tables_dir, "devices"))


def audit_sample_per_school(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit list: written as a table, returned as stored."""
    base = work_dir(spark, "audit_sample")
    write_table(estimates.audit_sample(_inventory(spark, tables_dir)), base, "audit_sample")
    return read_table(spark, base, "audit_sample")


def duplicate_device_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return clusters.duplicate_device_clusters(read_raw(spark, tables_dir, "devices"))


def _school_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    sources = [("devices", "location_name"), ("enrollment", "school_name"), ("budget", "school_name"),
               ("staff", "department_name")]
    frames = [read_raw(spark, tables_dir, t).select(F.lit(t).alias("source"), F.col(c).alias("raw_name"))
              for t, c in sources]
    names = frames[0]
    for f in frames[1:]:
        names = names.unionByName(f)
    return names.filter(F.col("raw_name").isNotNull()).distinct()


def fuzzy_school_name_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return clusters.fuzzy_school_name_groups(_school_names(spark, tables_dir))


def ship_year_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions by the estimator chosen on validation; holdout errors are stored beside them."""
    inventory = written(_inventory(spark, tables_dir), "inventory")
    chosen, errors = models.ship_year_model_report(inventory)
    base = work_dir(spark, "ship_year_model")
    report = spark.createDataFrame([(name, float(mae), name == chosen) for name, mae in errors.items()],
                                   "estimator string, holdout_mae double, chosen boolean")
    write_table(report, base, "holdout_errors")
    return models.ship_year_imputation(inventory, chosen)


def school_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact = _fact(spark, tables_dir, reused=True)
    coverage = reports.device_coverage(fact)
    card = analysis.school_scorecard(fact, coverage, reports.age_summary(fact), reports.missing_date_share(fact),
                                     reports.old_device_share(fact))
    return models.school_segments(card, coverage)
