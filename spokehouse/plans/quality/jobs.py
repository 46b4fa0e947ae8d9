"""Jobs that test the warehouse models and audit the feeds."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators import audits, duplicates
from spokehouse.operators.facts import filter_valid_trips
from spokehouse.operators.rides import RIDE_KEYS
from spokehouse.operators.staging import staged_trips
from spokehouse.operators.stations import visits
from spokehouse.operators.tuning import run_concurrently
from spokehouse.plans.common import (
    REPORTING_DATE,
    resolve_output_dir,
    read_payloads,
    read_trips,
)
from spokehouse.sources.feeds import RAW_TRIPS, ROW_KEYS, TRIP_RECORDS
from spokehouse.sources.tables import Table
from spokehouse.warehouse.build import build
from spokehouse.warehouse.quarantine import quarantine_rejects, quarantine_table


def run_data_tests(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Run the declared not-null, uniqueness and relationship tests on the warehouse.

    Tables missing from ``output_dir`` are built first. The report and the failing rows are stored.
    """
    warehouse = build(
        spark, RAW_TRIPS.path(data_dir), resolve_output_dir(spark, output_dir), as_of
    )
    return warehouse.test_report.select(
        "test_name", "model", "column_name", "failures", "status"
    )


def rejected_trip_quarantine(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every raw row excluded from the fact table, with its rejection reason."""
    table = quarantine_table(spark, resolve_output_dir(spark, output_dir))
    quarantine_rejects(RAW_TRIPS.read(spark, data_dir), table)
    return table.read()


def stage_quality_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each file's staged trips across the three quality tiers."""
    return audits.summarize_quality_by_file(
        staged_trips(read_payloads(spark, data_dir), REPORTING_DATE)
    )


def deduplicate_trips(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Keep the earliest loaded record of each trip and write its duplicates to a separate table."""
    base_dir = resolve_output_dir(spark, output_dir)
    unique_table = Table(spark, f"{base_dir}/unique_trips")
    duplicates_table = Table(spark, f"{base_dir}/dropped_copies")
    result = duplicates.first_deliveries(TRIP_RECORDS.read(spark, data_dir))
    run_concurrently(
        spark,
        partial(unique_table.replace, result.kept),
        partial(duplicates_table.replace, result.dropped),
    )
    return unique_table.read().select(
        *ROW_KEYS, "loaded_at", *RIDE_KEYS, "usertype", "copies", "files"
    )


def duplicate_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate keys that fail the fact table's uniqueness test, with the cause."""
    return duplicates.find_duplicate_trip_ids(read_trips(spark, data_dir))


def orphan_station_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station ids in the fact table that are missing from the station dimension."""
    records_df = TRIP_RECORDS.read(spark, data_dir)
    return audits.find_orphan_stations(
        filter_valid_trips(records_df), visits(records_df)
    )


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each file's JSON keys and value types to detect schema drift."""
    return audits.profile_payload_keys(read_payloads(spark, data_dir))


def detect_misnamed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that do not match the schema implied by their name, and report the trips dropped."""
    return audits.audit_file_layouts(read_payloads(spark, data_dir))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every loaded file for missing rows, duplicate rows, reloads and load latency."""
    return audits.summarize_file_loads(RAW_TRIPS.read(spark, data_dir))


def trip_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the trip fields by year for nulls, blanks, cardinality and most frequent values."""
    return audits.profile_fields(TRIP_RECORDS.read(spark, data_dir))
