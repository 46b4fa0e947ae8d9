"""Tests for exactly-once file loading and incremental staging. The malformed lines are synthetic."""

import csv

import pytest
from pyspark.sql.functions import lit

from spokehouse.operators.staging import staged_trips
from spokehouse.plans.ingest.jobs import incremental_stage_loads, load_trip_files
from spokehouse.sources.feeds import RAW_TRIPS
from spokehouse.warehouse.loading import FileLoader, IncrementalStager
from tests.comparing import get_file_sizes, rows_of, run_sql
from tests.samples import (
    AS_OF,
    to_datetime,
    make_file_lines,
    make_feed_df,
    make_payload,
    raw_row,
    write_feeds,
)

HEADER = "bikeid,started_at,ended_at,Start Station Id"
LINE = '7,2026-05-04 08:00:00,2026-05-04 08:10:00,"A, ""B"""'


def split(text):
    try:
        return next(csv.reader([text], strict=True))
    except csv.Error:
        return None


def reference_load_rows(data_dir):
    headers_by_file, rows = {}, []
    for line in run_sql(
        data_dir, "FROM trip_file_lines ORDER BY filename, line_number"
    ).to_pylist():
        text = line["line_text"].removeprefix("\N{BYTE ORDER MARK}").removesuffix("\r")
        if not text.strip(" "):
            continue
        fields = split(text)
        if fields and fields[0].lower() in ("tripduration", "bikeid"):
            headers_by_file.setdefault(
                line["filename"], [name.lower().replace(" ", "_") for name in fields]
            )
            continue
        column_names = headers_by_file.setdefault(
            line["filename"], [f"col{i}" for i in range(1, 16)]
        )
        is_valid = fields and len(fields) == len(column_names)
        outcome = (
            ("loaded", column_names, fields) if is_valid else ("rejected", None, None)
        )
        rows.append((line["filename"], line["line_number"], *outcome))
    return rows


def lines(spark, *filenames):
    rows = [
        row
        for name in filenames
        for row in make_file_lines(name, HEADER, LINE, '7,"cut', "7,8")
    ]
    return make_feed_df(spark, rows, "trip_file_lines")


@pytest.mark.parametrize("feeds", ["supplied_dir", "awkward_dir"])
def test_load_matches_csv_module(spark, request, feeds):
    data_dir = request.getfixturevalue(feeds)
    assert rows_of(load_trip_files(spark, data_dir)) == reference_load_rows(data_dir)


def test_load_writes_stageable_raw_rows_and_quarantines_malformed_lines(
    spark, tmp_path, empty_dir
):
    loader = FileLoader(spark, str(tmp_path))
    loader.load(lines(spark, "a.csv"), loaded_at=to_datetime("2026-06-01 12:00"))

    assert loader.raw().dtypes == RAW_TRIPS.read(spark, empty_dir).dtypes
    staged_df = staged_trips(loader.raw(), AS_OF)
    assert rows_of(
        staged_df, "start_station_id", "tripduration", "file_row_number", "loaded_at"
    ) == [('A, "B"', 600, 2, to_datetime("2026-06-01 12:00"))]
    assert rows_of(loader.quarantine(), "file_row_number", "line_text", "problem") == [
        (3, '7,"cut', "open_quote"),
        (4, "7,8", "wrong_field_count"),
    ]


def test_files_load_exactly_once_across_reruns_and_interruptions(
    spark, tmp_path, stop_before_commit
):
    loader = FileLoader(spark, str(tmp_path))
    loader.load(lines(spark, "a.csv"))
    stop_before_commit("loaded_files")
    with pytest.raises(InterruptedError):
        loader.load(lines(spark, "a.csv", "b.csv"))
    for _ in range(2):
        loader.load(lines(spark, "a.csv", "b.csv", "c.csv"))

    assert rows_of(loader.raw(), "filename") == [("a.csv",), ("b.csv",), ("c.csv",)]
    assert loader.quarantine().count() == 6
    assert loader.ledger.read().count() == 3


def test_incremental_staging_matches_full_batch(spark, awkward_dir, tmp_path):
    ledgers = [
        rows_of(incremental_stage_loads(spark, awkward_dir, output_dir=str(tmp_path)))
        for _ in range(2)
    ]
    staged_df = IncrementalStager(spark, str(tmp_path)).staged.read().drop("run_number")
    assert rows_of(staged_df) == rows_of(
        staged_trips(RAW_TRIPS.read(spark, awkward_dir), AS_OF)
    )
    assert ledgers[0] == ledgers[1]


def test_failure_before_ledger_commit_does_not_lose_or_duplicate_rows(
    spark, tmp_path, stop_before_commit
):
    raw_rows = [
        raw_row(make_payload(), load_id="first", loaded_at="2026-02-01"),
        raw_row(make_payload(), load_id="second", loaded_at="2026-03-01"),
        raw_row(make_payload(), load_id="older but seen last", loaded_at="2026-01-01"),
    ]
    stager = IncrementalStager(spark, str(tmp_path))
    stager.run(make_feed_df(spark, raw_rows[:1], "raw_trips"), AS_OF)
    first_run_files = set(stager.staged.read().inputFiles())

    stop_before_commit("staged_loads")
    with pytest.raises(InterruptedError):
        stager.run(make_feed_df(spark, raw_rows[:2], "raw_trips"), AS_OF, lit(2))
    stager.run(make_feed_df(spark, raw_rows, "raw_trips"), AS_OF, lit(3))

    expected = [("first", 1), ("older but seen last", 3), ("second", 3)]
    assert rows_of(stager.staged.read(), "load_id", "run_number") == expected
    assert rows_of(stager.ledger.read(), "load_id", "run_number") == expected
    assert first_run_files < set(stager.staged.read().inputFiles())


def test_rerun_stages_new_loads_and_new_files_of_existing_load(spark, tmp_path):
    initial_rows = [raw_row(make_payload(), filename="a.csv")]
    new_rows = [
        raw_row(make_payload(), filename="b.csv"),
        raw_row(None, load_id="old", loaded_at="2020-01-01"),
    ]

    def run_job(rows):
        data_dir = write_feeds(tmp_path / "in", raw_trips=rows)
        ledger_df = incremental_stage_loads(
            spark, data_dir, output_dir=f"{tmp_path}/out"
        )
        return rows_of(ledger_df, "run_number", "load_id", "raw_rows", "staged_rows")

    assert run_job(initial_rows) == [(3, "load-1", 1, 1)]
    ledger_rows = run_job(initial_rows + new_rows)
    file_sizes = get_file_sizes(tmp_path / "out")
    assert ledger_rows == [(3, "load-1", 1, 1), (4, "old", 1, 0), (5, "load-1", 1, 1)]
    assert rows_of(spark.read.parquet(f"{tmp_path}/out/staged"), "filename") == [
        ("a.csv",),
        ("b.csv",),
    ]
    assert (run_job(initial_rows + new_rows), get_file_sizes(tmp_path / "out")) == (
        ledger_rows,
        file_sizes,
    )
