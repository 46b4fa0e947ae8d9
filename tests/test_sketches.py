"""Tests that sketch estimates stay within their stated error bounds."""

import math
from collections import defaultdict
from datetime import timedelta

import pytest

from spokehouse.operators import sketches
from spokehouse.plans.estimates import jobs
from tests.comparing import rows_of, get_reference_rows


@pytest.fixture(params=["supplied_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_values_by_key(data_dir, value_column, *key_columns):
    groups = defaultdict(list)
    for trip in get_reference_rows(data_dir, "trips"):
        groups[tuple(trip[column] for column in key_columns)].append(trip[value_column])
    return dict(groups)


def test_approx_route_bikes_within_error_bound(spark, data_dir):
    bikes_by_route = group_values_by_key(
        data_dir, "bikeid", "start_station_id", "end_station_id"
    )
    estimates = rows_of(jobs.approx_route_bikes(spark, data_dir))
    expected_counts = sorted(
        (start, end, len(ids))
        for (start, end), ids in bikes_by_route.items()
        if start != end
    )
    assert [row[:3] for row in estimates] == expected_counts
    for start, end, _, estimate in estimates:
        assert estimate == pytest.approx(
            len(set(bikes_by_route[start, end]) - {None}), rel=0.05
        )


def test_sketches_have_bounded_size_and_deduplicate_bikes_across_months(spark):
    trips_df = spark.range(400_000).selectExpr(
        "'A' AS start_station_id",
        "'B' AS end_station_id",
        "STRING(id DIV 2) AS bikeid",
        "make_timestamp_ntz(2026, 1 + id % 12, 1, 8, 0, 0) AS starttime",
    )
    monthly_df = sketches.build_monthly_route_sketches(trips_df)
    assert monthly_df.selectExpr("max(length(bike_sketch))").first()[0] < 17_000
    assert sketches.estimate_bikes_per_route(
        monthly_df
    ).first().approx_bikes == pytest.approx(200_000, rel=0.03)


def test_approx_rolling_active_bikes_within_error_bound(spark, data_dir):
    bikes_by_day = group_values_by_key(data_dir, "bikeid", "trip_date")
    estimates = rows_of(jobs.approx_rolling_active_bikes(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(
        (day, len(ids)) for (day,), ids in bikes_by_day.items()
    )
    for day, _, *counts in estimates:
        for window_days, estimate in zip((7, 30, 90), counts, strict=True):
            active_bikes = set().union(
                *(
                    bikes_by_day.get((day - timedelta(lag),), [])
                    for lag in range(window_days)
                )
            )
            assert estimate == pytest.approx(len(active_bikes - {None}), rel=0.05)


def test_approx_duration_quantiles_within_rank_error_bound(spark, data_dir):
    durations = group_values_by_key(
        data_dir, "duration_seconds", "trip_year", "trip_month", "usertype"
    )
    estimates = rows_of(jobs.approx_duration_quantiles(spark, data_dir))
    assert len(estimates) == len(durations)
    for month, usertype, count, *quantiles in estimates:
        sorted_durations = sorted(durations[month.year, month.month, usertype])
        assert count == len(sorted_durations) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = math.floor((probability - 0.005) * count)
            max_rank = math.ceil((probability + 0.005) * count)
            assert estimate in sorted_durations[max(min_rank, 1) - 1 : max_rank]


def test_finds_heavy_hitter_routes_in_long_tail_data(spark):
    trips_df = spark.range(200_000, numPartitions=7).selectExpr(
        "'A' AS start_station_id",
        "CASE WHEN id % 500 = 0 THEN 'even' WHEN id < 402 THEN 'early' ELSE STRING(id) END AS end_station_id",
    )
    heavy_hitters = rows_of(sketches.find_heavy_hitter_routes(trips_df))
    assert heavy_hitters == [("A", "early", 401, 200_000), ("A", "even", 400, 200_000)]
