"""Tests for landing-to-warehouse ingestion, recovery and compaction. The malformed lines are synthetic."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from spokehouse.operators.facts import build_trip_facts
from spokehouse.operators.recovery import recover_trips
from spokehouse.operators.staging import staged_trips
from spokehouse.operators.stations import build_station_dimension
from spokehouse.plans.ingest.jobs import (
    ingest_files_to_warehouse,
    recover_misnamed_trips,
)
from spokehouse.plans.maintenance.jobs import compact_fact_table
from spokehouse.warehouse import compaction
from spokehouse.warehouse.build import build, open_warehouse
from spokehouse.warehouse.ingestion import build_file_reconciliation, ingest
from spokehouse.warehouse.loading import FileLoader
from spokehouse.warehouse.models import fact_table, staged_table
from spokehouse.warehouse.quarantine import quarantine_table
from tests.comparing import get_file_sizes, rows_of, get_reference_rows
from tests.samples import (
    AS_OF,
    make_feed_df,
    make_payload,
    raw_row,
    record,
    write_feeds,
)

HEADER = "bikeid,started_at,ended_at,start_station_id,start_station_name,start_lat,start_lng,end_station_id"
LINE_TEMPLATE = (
    "7,2026-{month}-04 08:00:00,2026-{month}-04 08:10:00,A,Pier,40.5,-74,{end}"
)


def write_landing_file(landing_dir, filename, *trips):
    """Write a CSV file with a header and one line per ``(month, end_station)`` pair."""
    lines = [
        LINE_TEMPLATE.format(month=month, end=end_station)
        for month, end_station in trips
    ]
    landing_dir.mkdir(exist_ok=True)
    (landing_dir / filename).write_text("\n".join([HEADER, *lines]))


def test_ingest_loads_only_new_files_and_resumes_interrupted_run(
    spark, tmp_path, stop_before_commit
):
    landing_dir = tmp_path / "in"
    warehouse_dir = str(tmp_path / "out")
    write_landing_file(
        landing_dir, "first.csv", ("04", "A"), ("05", "B"), ("05", ""), ("05", '"cut')
    )
    ingest(spark, str(landing_dir), warehouse_dir, AS_OF)

    write_landing_file(landing_dir, "first.csv", ("01", "changed"))
    write_landing_file(landing_dir, "misnamed [2023]+.csv", ("05", "A"), ("06", "A"))
    stop_before_commit("stations")
    with pytest.raises(InterruptedError):
        ingest(spark, str(landing_dir), warehouse_dir, AS_OF)
    with pytest.raises(FileNotFoundError):
        open_warehouse(spark, warehouse_dir, AS_OF)

    write_landing_file(landing_dir, "header.csv")
    models = ingest(spark, str(landing_dir), warehouse_dir, AS_OF)
    assert rows_of(build_file_reconciliation(spark, warehouse_dir)) == [
        ("first.csv", 1, 3, 1, 3, 0, 2, 1200, 1),
        ("header.csv", 3, 0, 0, 0, 0, 0, 0, 0),
        ("misnamed [2023]+.csv", 2, 2, 0, 2, 2, 2, 1200, 0),
    ]
    assert rows_of(models["stations"], "station_id", "total_trip_activities") == [
        ("A", 3)
    ]
    assert rows_of(spark.table("bike_utilization"), "total_trips") == [(4,)]
    assert rows_of(quarantine_table(spark, warehouse_dir).read(), "reason") == [
        ("no_end_station",)
    ]

    sizes_before_rerun = get_file_sizes(warehouse_dir)
    ingest(spark, str(landing_dir), warehouse_dir, AS_OF)
    assert get_file_sizes(warehouse_dir) == sizes_before_rerun
    assert (
        build(spark, f"{warehouse_dir}/raw_trips", str(tmp_path / "built"), AS_OF)
        .models["staged"]
        .count()
        == 3
    )


def test_two_incremental_runs_match_full_rebuild(spark, supplied_dir, tmp_path):
    report = ingest_files_to_warehouse(
        spark, supplied_dir, output_dir=str(tmp_path)
    ).collect()
    raw_df = FileLoader(spark, str(tmp_path)).raw()
    models = open_warehouse(spark, str(tmp_path), AS_OF)
    assert rows_of(models["staged"]) == rows_of(
        staged_trips(raw_df, AS_OF).union(recover_trips(raw_df, AS_OF))
    )
    assert rows_of(models["facts"]) == rows_of(
        build_trip_facts(models["staged"], AS_OF)
    )
    assert rows_of(models["stations"]) == rows_of(
        build_station_dimension(models["staged"], AS_OF)
    )
    assert {row.run_number for row in report} == {1, 2}
    quarantined_count = quarantine_table(spark, str(tmp_path)).read().count()
    assert sum(row.loaded_lines - row.fact_rows for row in report) == quarantined_count


def test_recovery_is_idempotent_and_parses_rider_fields_by_actual_filename(
    spark, tmp_path
):
    misnamed_row = raw_row(make_payload(birth_year="1970"), filename="2015.csv")
    data_dir = write_feeds(
        tmp_path / "in",
        raw_trips=[
            misnamed_row,
            misnamed_row,
            raw_row(make_payload(birth_year="1970")),
        ],
    )
    for _ in range(2):
        recovered_df = recover_misnamed_trips(spark, data_dir, output_dir=str(tmp_path))
        assert (
            rows_of(recovered_df, "tripduration", "best_layout") == [(600, "plain")] * 2
        )
    table = staged_table(spark, str(tmp_path))
    assert rows_of(table.read(), "recovered_as", "birth_year") == [
        (None, 1988),
        *[("plain", 1970)] * 2,
    ]
    assert table.version() == 2


def test_interrupted_compaction_resumes_and_minimizes_file_count(
    spark, tmp_path, stop_before_commit
):
    def make_month_records(month, num_loads, num_trips):
        days = range(1, num_trips + 1)
        return [
            record(
                f"2026-{month}-{day:02d}",
                loaded_at=f"2026-{7 + day % num_loads:02d}-01",
            )
            for day in days
        ]

    records_df = make_feed_df(
        spark,
        [
            *make_month_records("01", 1, 3),
            *make_month_records("02", 2, 6),
            *make_month_records("03", 5, 5) * 2,
        ],
    )
    fact_table(spark, str(tmp_path)).replace(
        compaction.partition_facts_by_delivery(records_df, AS_OF)
    )
    table = fact_table(spark, str(tmp_path), max_rows_per_file=4)
    untouched_files = {
        path for path in table.read().inputFiles() if "trip_month=3" not in path
    }
    stop_before_commit("facts")
    with pytest.raises(InterruptedError):
        compaction.compact(table)

    report_df = compaction.build_compaction_report(
        table, compaction.compact(table)
    ).drop("trip_year")
    assert rows_of(report_df) == [
        (1, 1, 1, 1, 3, 3, 1800),
        (2, 2, 2, 2, 6, 6, 3600),
        (3, 5, 5, 3, 10, 5, 6000),
    ]
    facts_df = build_trip_facts(records_df, AS_OF)
    assert rows_of(spark.read.parquet(table.path), *facts_df.columns) == rows_of(
        facts_df
    )
    assert untouched_files < set(table.read().inputFiles())
    for path in table.read().inputFiles():
        start_times = (
            pq.ParquetFile(path.removeprefix("file://"))
            .read(["starttime"])[0]
            .to_pylist()
        )
        assert len(start_times) <= 4 and start_times == sorted(
            start_times, reverse=True
        )

    sizes_before_rerun = get_file_sizes(tmp_path)
    compaction.compact(table)
    assert get_file_sizes(tmp_path) == sizes_before_rerun


def test_compaction_job_deletes_superseded_delivery_files(
    spark, supplied_dir, tmp_path
):
    report = compact_fact_table(spark, supplied_dir, output_dir=str(tmp_path)).collect()
    trips = [
        (trip["trip_year"], trip["trip_month"], f"{trip['loaded_at']:%Y%m}")
        for trip in get_reference_rows(supplied_dir, "trips")
    ]
    assert {row[:2]: row.trip_count for row in report} == Counter(
        trip[:2] for trip in trips
    )
    delivery_counts = Counter(trip[:2] for trip in set(trips))
    assert all(
        row.files_before == row.deliveries == delivery_counts[row[:2]] for row in report
    )
    assert (
        sum(row.files_after for row in report)
        == len(get_file_sizes(tmp_path, "*.parquet"))
        == len(report)
    )


def make_fragmented_table(spark, warehouse_dir, trips_by_month, limit):
    """Create a fact table with each monthly partition split across three deliveries."""
    records = [
        record(
            f"{datetime(2026, month, 1) + timedelta(minutes=i)}",
            loaded_at=f"2026-0{7 + i % 3}-01",
        )
        for month, num_trips in trips_by_month.items()
        for i in range(num_trips)
    ]
    fact_table(spark, str(warehouse_dir)).replace(
        compaction.partition_facts_by_delivery(make_feed_df(spark, records), AS_OF)
    )
    return fact_table(spark, str(warehouse_dir), max_rows_per_file=limit)


def get_row_counts_per_file(table):
    """Return per-file row counts by month, asserting that each file is sorted by start time descending."""
    counts_by_month = defaultdict(list)
    for path in table.read().inputFiles():
        start_times = (
            pq.ParquetFile(path.removeprefix("file://"))
            .read(["starttime"])[0]
            .to_pylist()
        )
        assert start_times == sorted(start_times, reverse=True)
        counts_by_month[start_times[0].month].append(len(start_times))
    return {month: sorted(counts) for month, counts in counts_by_month.items()}


def test_compaction_parallelizes_large_partition_without_shuffling_trips(
    spark, tmp_path, shuffled_bytes
):
    table = make_fragmented_table(
        spark, tmp_path, {1: 3500, 2: 1000, 3: 20, 4: 30}, limit=1000
    )
    rows_before = rows_of(table.read())
    assert shuffled_bytes(lambda: compaction.compact(table)) < 20_000
    assert rows_of(table.read()) == rows_before
    assert get_row_counts_per_file(table) == {
        1: [500, 1000, 1000, 1000],
        2: [1000],
        3: [20],
        4: [30],
    }
    task_ids = {
        Path(path).name.split("-")[1]
        for path in table.read().inputFiles()
        if "trip_month=1" in path
    }
    assert len(task_ids) >= min(spark.sparkContext.defaultParallelism, 4)


def test_compaction_interrupted_between_commits_keeps_committed_partitions(
    spark, tmp_path, monkeypatch, stop_before_commit
):
    monkeypatch.setattr(compaction, "TASKS_PER_COMMIT", 1)
    table = make_fragmented_table(spark, tmp_path, {1: 101, 2: 14}, limit=4)
    rows_before = rows_of(table.read())
    stop_before_commit("facts", after=1)
    with pytest.raises(InterruptedError):
        compaction.compact(table)
    assert rows_of(table.read()) == rows_before
    assert get_row_counts_per_file(table) == {1: [1, *[4] * 25], 2: [4, 5, 5]}

    compaction.compact(table)
    assert rows_of(table.read()) == rows_before
    assert get_row_counts_per_file(table) == {1: [1, *[4] * 25], 2: [2, 4, 4, 4]}


def test_compaction_sorts_large_file_in_time_range_chunks(
    spark, tmp_path, monkeypatch, small_pages, rows_through
):
    monkeypatch.setattr(compaction, "ROWS_PER_TASK", 5000)
    table = make_fragmented_table(
        spark, tmp_path, {1: 20_000, 2: 20, 3: 30}, limit=20_000
    )
    rows_before = rows_of(table.read())
    operator_row_counts = rows_through(table)
    compaction.compact(table)
    assert max(operator_row_counts["Sort"]) == 5000 and sum(
        operator_row_counts["Sort"]
    ) == len(rows_before)
    assert sum(operator_row_counts["Scan"]) < 1.5 * len(rows_before)
    assert rows_of(table.read()) == rows_before
    assert get_row_counts_per_file(table) == {1: [20_000], 2: [20], 3: [30]}


def test_chunked_sort_preserves_duplicate_and_malformed_rows_in_unsorted_input(
    spark, tmp_path, monkeypatch, small_pages, stop_before_commit
):
    monkeypatch.setattr(compaction, "ROWS_PER_TASK", 400)
    records = [
        record(datetime(2026, 3, 1) + timedelta(minutes=30 * i)) for i in range(1300)
    ]
    # Simulate stored facts with a null starttime, or a null or incorrect trip_day.
    corrupted_columns = {
        "starttime": expr(
            "IF(file_row_number % 3 = 0 AND bikeid = '7', NULL, starttime)"
        ),
        "trip_day": expr(
            "CASE file_row_number % 100 WHEN 1 THEN NULL WHEN 2 THEN 15 ELSE trip_day END"
        ),
    }
    facts_df = build_trip_facts(
        make_feed_df(spark, records + [record("2026-03-08 02:30", bikeid=None)] * 500),
        AS_OF,
    )
    fact_table(spark, str(tmp_path)).replace(
        facts_df.withColumns(corrupted_columns).repartition(3)
    )
    table = fact_table(spark, str(tmp_path), max_rows_per_file=1000)
    rows_before = Counter(table.read().collect())
    stop_before_commit("facts")
    with pytest.raises(InterruptedError):
        compaction.compact(table)

    compaction.compact(table)
    assert Counter(table.read().collect()) == rows_before
    files = [
        pq.ParquetFile(path.removeprefix("file://"))
        for path in table.read().inputFiles()
    ]
    assert sorted(file.metadata.num_rows for file in files) == [800, 1000]
    for file in files:
        start_times = [
            start_time or datetime.min
            for start_time in file.read(["starttime"])[0].to_pylist()
        ]
        assert start_times == sorted(start_times, reverse=True)
