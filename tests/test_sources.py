"""Tests for tables, extracts, landing folders and the shared workspace."""

import csv
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit

from spokehouse.sources import landing, workspace
from spokehouse.sources.extracts import CsvExtract
from spokehouse.sources.feeds import RAW_TRIPS, TRIP_FILE_LINES
from spokehouse.sources.folders import HadoopFolder
from spokehouse.sources.tables import Table
from tests.comparing import get_file_sizes, rows_of
from tests.samples import make_feed_df, record


def numbers(spark, *values):
    return (
        spark.range(100)
        .filter(col("id").isin(*values))
        .selectExpr("INT(id DIV 10) AS tens", "id")
    )


def ids(df):
    return [value for (value,) in rows_of(df, "id")]


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/numbers", partition_by=["tens"])
    table.replace(numbers(spark, 1, 11, 21), step=1)
    return table


def test_replace_overwrites_rows_and_metadata(spark, table):
    table.replace(numbers(spark, 2))
    assert ids(table.read()) == ids(spark.read.parquet(table.path)) == [2]
    assert table.read().columns == ["tens", "id"]
    assert table.note("step") is None


def test_appends_overwrites_and_clears_partitions(spark, table):
    table.append(numbers(spark, 2, 12), other="kept")
    table.replace_partitions({"tens=1", "tens=2"}, numbers(spark, 13, 33), step=2)
    assert ids(table.read()) == ids(spark.read.parquet(table.path)) == [1, 2, 13, 33]
    assert ids(table.read(table.partitions_of(numbers(spark, 5, 25)))) == [1, 2]
    assert (table.note("step"), table.note("other")) == (2, "kept")


def test_interrupted_write_leaves_table_unchanged(spark, table, stop_before_commit):
    stop_before_commit("numbers")
    with pytest.raises(InterruptedError):
        table.replace_partitions({"tens=1"}, numbers(spark, 12), step=2)
    assert (ids(table.read()), table.note("step")) == ([1, 11, 21], 1)
    assert ids(spark.read.parquet(table.path)) == [1, 11, 21]


@pytest.mark.parametrize("partition_by", [["tens"], []])
def test_interrupted_swap_fails_direct_parquet_reads_until_recovered(
    spark, tmp_path, monkeypatch, partition_by
):
    table = Table(spark, str(tmp_path), partition_by)
    table.replace(numbers(spark, 1, 11))
    with monkeypatch.context() as patch:
        patch.setattr(HadoopFolder, "remove", Mock(side_effect=InterruptedError))
        with pytest.raises(InterruptedError):
            table.replace(numbers(spark, 2))
    with pytest.raises(
        Exception, match="(?i)conflicting|not a parquet file|FAILED_READ_FILE"
    ):
        spark.read.schema("id BIGINT").parquet(table.path).collect()
    assert (
        ids(Table(spark, table.path).read())
        == ids(spark.read.parquet(table.path))
        == [2]
    )


def test_replace_deletes_only_files_written_by_same_instance(spark, table):
    original_contents = {
        path.read_bytes() for path in get_file_sizes(table.path, "*.parquet")
    }
    reopened_table = Table(spark, table.path, ["tens"])
    for value in (2, 3):
        reopened_table.replace(numbers(spark, value))
    assert {
        path.read_bytes()
        for path in get_file_sizes(f"{table.path}/_retired", "*.parquet")
    } == original_contents
    assert len(get_file_sizes(table.path, "*.parquet")) == len(original_contents) + 1


def test_empty_table_keeps_schema_and_missing_table_raises(spark, table, tmp_path):
    table.replace(numbers(spark, -1))
    assert table.read().dtypes == [("tens", "int"), ("id", "bigint")]
    assert table.read().count() == 0
    with pytest.raises(FileNotFoundError):
        Table(spark, f"{tmp_path}/absent").read()


def test_append_rejects_schema_mismatch(spark, table):
    with pytest.raises(ValueError):
        table.append(numbers(spark, 3).withColumn("id", lit("three")))


def test_csv_extract_preserves_values_and_order_of_last_successful_export(
    spark, tmp_path, monkeypatch
):
    names = [None, "", ' a, "b" ', "\\N", "back\\", "tab\t", "two\r\nlines"]
    names += ["007.10", '""', "#é\U0001f6b2"]
    records = [
        record("2026-03-08 02:30:00.000001", start_station_name=name) for name in names
    ]
    df = make_feed_df(spark, records).select(
        "file_row_number", "start_station_name", "starttime"
    )
    extract = CsvExtract(spark, str(tmp_path), "extract")
    extract.replace(df.limit(2), "file_row_number")
    extract.replace(df.repartition(3), "file_row_number")
    original_move = HadoopFolder.move

    def fail_on_draft_move(folder, name, new_name):
        if name.startswith("_drafts"):
            raise InterruptedError("stopped by the test")
        original_move(folder, name, new_name)

    monkeypatch.setattr(HadoopFolder, "move", fail_on_draft_move)
    with pytest.raises(InterruptedError):
        extract.replace(df.limit(1), "file_row_number")

    assert rows_of(extract.read(df.schema)) == rows_of(df)
    written_names = []
    for path in sorted(Path(tmp_path, "extract").rglob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            written_names += [row["start_station_name"] for row in csv.DictReader(file)]
    assert written_names == [name or "" for name in names]


def test_raw_rows_round_trip_through_json_lines(spark, awkward_dir, tmp_path):
    raw_df = RAW_TRIPS.read(spark, awkward_dir)
    landing.write_raw_json(raw_df, f"{tmp_path}/json")
    assert rows_of(landing.read_raw_json(spark, f"{tmp_path}/json")) == rows_of(raw_df)


def test_line_numbers_are_continuous_across_input_splits(spark, tmp_path, configure):
    files = {
        "big file+1%.csv": [f"line {n}\r" * (n % 4) for n in range(2000)],
        "sub/small.csv": ["x"],
    }
    (tmp_path / "sub").mkdir()
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    configure("spark.sql.files.maxPartitionBytes", "3000")

    actual = rows_of(
        landing.read_lines(spark, str(tmp_path)), "filename", "line_number", "line_text"
    )
    assert actual == [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]


def test_split_files_preserve_line_numbers(spark, supplied_dir, tmp_path):
    lines_df = TRIP_FILE_LINES.read(spark, supplied_dir).filter(
        "line_number NOT IN (1, 7, 8, 200)"
    )
    landing.write_split_files(lines_df, f"{tmp_path}/in", lines_per_piece=200)
    restored_df = landing.read_split_files(spark, f"{tmp_path}/in")
    assert rows_of(restored_df.filter("line_text <> ''")) == rows_of(
        lines_df.filter("line_text <> ''")
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files = workspace.materialize(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir in path for path in files)


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )
