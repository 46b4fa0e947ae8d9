"""Tests that ordered windows and ranks stay correct when split across partitions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit

from spokehouse.operators import sequences
from spokehouse.operators.ranking import with_percentiles, with_ranks
from spokehouse.plans.catalog import get_all_jobs
from tests.comparing import assert_matches_reference_sql, rows_of

SCANNING_JOBS = [
    "bike_idle_spells",
    "bike_overlapping_trips",
    "bike_relocations",
    "suspect_faulty_bikes",
    "repair_start_positions",
    "load_audit",
    "export_route_extract",
]


@pytest.fixture
def thin_slices(monkeypatch):
    monkeypatch.setattr(sequences, "SMALL_KEY_ROWS", 1)
    monkeypatch.setattr(sequences, "task_count", lambda spark: 200)


@pytest.fixture
def skewed(spark):
    return spark.range(3000).selectExpr(
        "IF(id % 2 = 0, -1, id % 601) AS key",
        "id AS step",
        "IF(id % 5 = 0, NULL, hash(id)) AS value",
    )


@pytest.mark.parametrize("name", SCANNING_JOBS)
def test_jobs_match_reference_sql_with_sliced_keys(
    spark, awkward_dir, thin_slices, name
):
    assert_matches_reference_sql(
        get_all_jobs()[name](spark, awkward_dir), awkward_dir, name
    )


def test_sliced_scan_matches_sequential_reference(skewed, thin_slices):
    scan_functions = {
        "greatest": sequences.max_preceding(col("value")),
        "nulls": sequences.count_preceding(isnull("value")),
        "next": sequences.next_value(col("step")),
    }
    rows_by_key = {}
    for row in rows_of(skewed):
        rows_by_key.setdefault(row[0], []).append(row)
    expected = []
    for rows in rows_by_key.values():
        for index, row in enumerate(rows):
            preceding_values = [
                value for _, _, value in rows[:index] if value is not None
            ]
            next_step = rows[index + 1][1] if index + 1 < len(rows) else None
            expected.append(
                (
                    *row,
                    max(preceding_values, default=None),
                    index - len(preceding_values),
                    next_step,
                )
            )
    assert (
        rows_of(
            sequences.scan_by_key(
                skewed.union(skewed), ["key"], ["step"], scan_functions
            )
        )
        == expected
    )


def test_hot_key_is_split_into_small_window_partitions(skewed, thin_slices):
    position_in_slice = sequences.ScanFunction(
        lit(1),
        over=lambda column, window: count(column).over(window),
        summary=lambda column, position: count(column),
        merge=lambda within_slice, across_slices: within_slice,
    )
    scanned_df = sequences.scan_by_key(
        skewed, ["key"], ["step"], {"position": position_in_slice}
    )
    assert scanned_df.agg(F.max("position")).first()[0] <= 30


def test_sliced_scan_can_be_planned_with_high_task_count(spark, monkeypatch):
    monkeypatch.setattr(sequences, "SMALL_KEY_ROWS", 1)
    monkeypatch.setattr(sequences, "task_count", lambda spark: 20_000)
    df = spark.range(100_000).selectExpr("id % 2 AS key", "id")
    scanned_df = sequences.scan_by_key(
        df, ["key"], ["id"], {"before": sequences.count_preceding(lit(True))}
    )
    assert scanned_df.filter("before = id DIV 2").count() == 100_000


def test_rank_is_one_plus_count_of_greater_values(spark):
    df = spark.range(500).selectExpr("id", "id * id % 37 AS a", "id DIV 100 AS b")
    rows = rows_of(df)
    expected = [
        (
            key,
            1 + sum(other[1] > a for other in rows),
            1 + sum(other[2] > b for other in rows),
        )
        for key, a, b in rows
    ]
    assert (
        rows_of(with_ranks(df, {"by_a": "a", "by_b": "b"}), "id", "by_a", "by_b")
        == expected
    )


def test_percentiles_use_nearest_rank_method(spark):
    groups = {
        "ten": range(1, 11),
        "eleven": range(1, 12),
        "one": [4],
        "lumpy": [1] * 9 + [7],
    }
    counts = [
        (name, *item)
        for name, values in groups.items()
        for item in Counter(values).items()
    ]
    histogram_df = spark.createDataFrame(counts, "name STRING, value INT, count BIGINT")
    percentiles_df = with_percentiles(
        histogram_df, ["name"], "value", {"p50": 50, "p90": 90}
    )
    assert set(rows_of(percentiles_df, "name", "p50", "p90")) == {
        ("ten", 5, 9),
        ("eleven", 6, 10),
        ("one", 4, 4),
        ("lumpy", 1, 1),
    }
