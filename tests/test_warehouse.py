"""Tests for the warehouse: storage layout, views, data quality tests, and resumable builds."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from spokehouse.operators import audits
from spokehouse.operators.facts import DURATION_BUCKETS
from spokehouse.plans.catalog import get_all_jobs
from spokehouse.plans.statements import build_statement
from spokehouse.session import clone_session
from spokehouse.sources.feeds import RAW_TRIPS, TRIP_RECORDS
from spokehouse.sources.tables import Table
from spokehouse.warehouse.build import build, open_warehouse
from spokehouse.warehouse.data_tests import NotNull, Relationship, Unique, run_tests
from spokehouse.warehouse.models import fact_table, publish_views, staged_table
from spokehouse.warehouse.quarantine import quarantine_rejects, quarantine_table
from tests.comparing import assert_tables_equal, get_file_sizes, rows_of, run_sql
from tests.samples import (
    AS_OF,
    make_feed_df,
    make_payload,
    raw_row,
    record,
    write_feeds,
)

# Maps each model (stored table or published view) to the jobs whose output columns it contains.
JOBS_BY_MODEL = {
    "facts": [
        "build_trip_facts",
        "fact_time_dimensions",
        "fact_trip_classes",
        "fact_rider_attributes",
    ],
    "stations": ["build_station_dimension", "station_operating_status"],
    "bikes": ["bike_utilization", "bike_maintenance_flags", "bike_efficiency_profiles"],
    "hourly": ["hourly_station_activity"],
    "routes": [
        "popular_routes",
        "route_rider_profiles",
        "route_volume_maturity",
        "route_health_actions",
    ],
    "durations": [
        "trip_duration_analysis",
        "duration_cell_rankings",
        "duration_cell_patterns",
    ],
    "users": ["user_type_analysis", "user_minute_intensity", "user_month_summary"],
}


@pytest.fixture(scope="module")
def warehouse_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("built"))


@pytest.fixture(scope="module")
def warehouse(spark, awkward_dir, warehouse_dir):
    return build(spark, RAW_TRIPS.path(awkward_dir), warehouse_dir, AS_OF)


@pytest.fixture(scope="module")
def staged_dir(warehouse, tmp_path_factory):
    """Return a feed directory that uses the warehouse's staged trips as its trip records."""
    return write_feeds(
        tmp_path_factory.mktemp("staged"),
        trip_records=warehouse.models["staged"].toArrow().to_pylist(),
    )


def read_column_per_file(df, column_name):
    """Return one list of column values per Parquet file, preserving the on-disk row order."""
    paths = sorted(path.removeprefix("file://") for path in df.inputFiles())
    return [
        pq.ParquetFile(path).read([column_name])[column_name].to_pylist()
        for path in paths
    ]


def is_descending(values):
    return len(values) > 0 and values == sorted(values, reverse=True)


@pytest.mark.parametrize("model", JOBS_BY_MODEL)
def test_model_matches_sql_output_of_each_job(warehouse, staged_dir, model):
    model_table = warehouse.models[model].toArrow()
    for job_name in JOBS_BY_MODEL[model]:
        expected = run_sql(staged_dir, build_statement(job_name))
        actual = model_table.select(expected.column_names)
        if job_name == "user_month_summary":
            actual = actual.group_by(expected.column_names).aggregate([])
        assert_tables_equal(actual, expected)


@pytest.mark.parametrize(
    "view, order",
    [
        ("bike_utilization", ["total_trips", "last_activity_date"]),
        ("hourly_station_activity", ["activity_hour_ts"]),
        ("popular_routes", ["analysis_timestamp", "trip_count", "last_trip_date"]),
        (
            "trip_duration_analysis",
            ["trip_year", "trip_month", "trip_count", "duration_bucket"],
        ),
        ("user_type_analysis", ["trip_year", "trip_month", "trip_day", "hour_of_day"]),
    ],
)
def test_views_are_registered_and_sorted(spark, warehouse, view, order):
    publish_views(warehouse.models["facts"], warehouse.models["stations"], AS_OF)
    bucket_ranks = {label: -limit for limit, label in DURATION_BUCKETS.items()}
    sort_keys = [
        [
            (
                bucket_ranks.get(row[name], -99_999)
                if name == "duration_bucket"
                else row[name]
            )
            for name in order
        ]
        for row in spark.sql(f"SELECT * FROM {view}").collect()
    ]
    assert is_descending(sort_keys)


def test_new_session_and_kpi_jobs_require_only_stored_tables(
    spark, warehouse, warehouse_dir
):
    session = clone_session(spark)
    file_sizes_before = get_file_sizes(warehouse_dir)
    assert session.catalog.listTables() == []
    open_warehouse(session, warehouse_dir, AS_OF)
    row_counts = dict(rows_of(warehouse.summary(), "model", "row_count"))
    for model in ("bikes", "hourly", "routes", "durations", "users"):
        view = JOBS_BY_MODEL[model][0]
        assert session.table(view).columns == warehouse.models[model].columns
        job_df = get_all_jobs()[view](
            spark, "no feeds here", warehouse_dir=warehouse_dir
        )
        assert session.table(view).count() == job_df.count() == row_counts[model] > 0
    assert get_file_sizes(warehouse_dir) == file_sizes_before


def test_tables_have_expected_partitioning_and_sort_order(warehouse):
    facts_df = warehouse.models["facts"]
    stations_df = warehouse.models["stations"]
    assert all(
        "/trip_year=" in path and "/trip_month=" in path
        for path in facts_df.inputFiles()
    )
    assert all(map(is_descending, read_column_per_file(facts_df, "starttime")))
    assert is_descending(
        sum(read_column_per_file(stations_df, "total_trip_activities"), [])
    )


def test_failing_rows_are_stored_for_every_failed_test(spark, warehouse):
    results = warehouse.test_report.collect()
    failed_results = [result for result in results if result.status == "fail"]
    assert len(results) == 26 and failed_results
    assert all(
        spark.read.parquet(result.failing_rows).count() == result.failures
        for result in failed_results
    )


def test_error_in_one_data_test_does_not_block_others(spark, tmp_path):
    trips_df = make_feed_df(
        spark, [record(route="AB"), record(route="AC"), record(route=("X", None))]
    ).repartition(1)
    models = {
        "trips": trips_df,
        "broken": trips_df.withColumn("bikeid", raise_error("bikeid").cast("string")),
    }
    tests = [
        NotNull("trips", "bikeid"),
        NotNull("trips", "absent"),
        Unique("broken", "bikeid"),
        NotNull("broken", "start_station_id"),
        Unique("trips", "start_station_id"),
        Relationship("trips", "end_station_id", "trips", "start_station_id"),
    ]
    report_df = run_tests(spark, models, str(tmp_path), tests).report
    assert rows_of(report_df, "model", "column_name", "status", "failures") == [
        ("broken", "bikeid", "error", None),
        ("broken", "start_station_id", "pass", 0),
        ("trips", "absent", "error", None),
        ("trips", "bikeid", "pass", 0),
        ("trips", "end_station_id", "fail", 2),
        ("trips", "start_station_id", "fail", 1),
    ]


def test_build_resumes_after_interruption_and_detects_input_changes(
    spark, tmp_path, stop_before_commit
):
    raw_path = RAW_TRIPS.path(
        write_feeds(tmp_path / "in", raw_trips=[raw_row(make_payload())])
    )
    output_dir = str(tmp_path / "out")
    staging_table = staged_table(spark, output_dir)
    stop_before_commit("facts")
    with pytest.raises(InterruptedError):
        build(spark, raw_path, output_dir, AS_OF)
    assert (
        list(Path(output_dir, "facts").rglob("*.parquet"))
        and not fact_table(spark, output_dir).exists()
    )
    for incomplete_dir in (output_dir, str(tmp_path / "absent")):
        with pytest.raises(FileNotFoundError):
            open_warehouse(spark, incomplete_dir, AS_OF)

    committed_dirs = staging_table.folders()
    assert build(spark, raw_path, output_dir, AS_OF).models["facts"].count() == 1
    assert staging_table.folders() == committed_dirs

    write_feeds(
        tmp_path / "in", raw_trips=[raw_row(make_payload()), raw_row(make_payload())]
    )
    assert rows_of(
        build(spark, raw_path, output_dir, AS_OF).models["facts"], "age"
    ) == [(38,), (38,)]
    next_year_warehouse = build(spark, raw_path, output_dir, date(2027, 1, 1))
    assert rows_of(next_year_warehouse.models["facts"], "age") == [(39,), (39,)]


def test_quarantine_and_fact_counts_reconcile_with_raw_count(
    spark, awkward_dir, warehouse, tmp_path
):
    raw_df = RAW_TRIPS.read(spark, awkward_dir)
    table = quarantine_table(spark, str(tmp_path))
    quarantine_rejects(raw_df, table)
    assert table.read().count() + warehouse.models["facts"].count() == raw_df.count()
    assert all("/reason=" in path for path in table.read().inputFiles())


def test_quarantine_is_not_published_when_reconciliation_fails(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(audits, "LOST_IN_FACTS", [])
    table = quarantine_table(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="do not add up"):
        quarantine_rejects(
            make_feed_df(spark, [raw_row(make_payload(seconds=5))], "raw_trips"), table
        )
    assert not table.exists()


def test_unique_and_duplicate_rows_reconcile_with_input(spark, awkward_dir, tmp_path):
    get_all_jobs()["deduplicate_trips"](spark, awkward_dir, output_dir=str(tmp_path))
    unique_df, dupes_df = (
        Table(spark, f"{tmp_path}/{name}").read()
        for name in ("unique_trips", "dropped_copies")
    )
    valid_df = TRIP_RECORDS.read(spark, awkward_dir).dropna(
        subset=["starttime", "stoptime"]
    )
    assert rows_of(
        dupes_df.unionByName(unique_df.drop("copies", "files")), *valid_df.columns
    ) == rows_of(valid_df)


def test_deduplication_shuffles_full_rows_only_once(
    spark, supplied_dir, shuffled_bytes
):
    single_shuffle_bytes = shuffled_bytes(
        TRIP_RECORDS.read(spark, supplied_dir).repartition("starttime").toArrow
    )
    assert (
        shuffled_bytes(lambda: get_all_jobs()["deduplicate_trips"](spark, supplied_dir))
        < 1.4 * single_shuffle_bytes
    )
