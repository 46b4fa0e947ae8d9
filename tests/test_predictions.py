"""Tests that models beat their baselines on held-out trips without target leakage."""

from collections import Counter
from datetime import datetime, timedelta
from functools import cache

import numpy as np
import pytest

from spokehouse.learning import clusters
from spokehouse.operators.facts import filter_valid_trips
from spokehouse.plans.predictions import jobs
from spokehouse.sources.feeds import ROW_KEYS
from spokehouse.sources.tables import Table
from tests.comparing import rows_of, run_sql, get_reference_rows
from tests.samples import make_feed_df, record, write_feeds

TRAIN_TEST_CUTOFF = datetime(2026, 1, 1)


def recorded_age(trip):
    age = trip["starttime"].year - (trip["birth_year"] or 0)
    return age if 16 <= age <= 90 else None


# Maps each job to a predicate for the trips it scores and the bounds of its prediction columns.
SCORING_RULES = {
    jobs.predict_trip_duration: (
        lambda trip: trip["starttime"] >= TRAIN_TEST_CUTOFF
        and trip["start_station_id"] != trip["end_station_id"],
        {"predicted_seconds": (60, 14_400)},
    ),
    jobs.classify_user_type: (
        lambda trip: trip["starttime"] >= TRAIN_TEST_CUTOFF
        or trip["usertype"] == "Unknown",
        {"customer_probability": (0, 1)},
    ),
    jobs.impute_rider_ages: (
        lambda trip: trip["starttime"] >= TRAIN_TEST_CUTOFF
        or recorded_age(trip) is None,
        {"estimated_age": (16, 90)},
    ),
    jobs.predict_trip_destination: (
        lambda trip: trip["starttime"] >= TRAIN_TEST_CUTOFF,
        dict.fromkeys(
            ["first_guess", "second_guess", "third_guess"], ("", chr(0x10FFFF))
        ),
    ),
}
# Maps each job to an override of a held-out trip's target, which must not affect its predictions.
TARGET_OVERRIDES = {
    jobs.predict_trip_duration: lambda row: {
        "stoptime": row["starttime"] + timedelta(minutes=7)
    },
    jobs.classify_user_type: lambda row: {"usertype": "Customer"},
    jobs.impute_rider_ages: lambda row: {"birth_year": 1950},
    jobs.predict_trip_destination: lambda row: {
        "end_station_id": "elsewhere",
        "end_latitude": 40.9,
    },
}


def distinct_trips(data_dir):
    return {
        tuple(trip[name] for name in ROW_KEYS): trip
        for trip in get_reference_rows(data_dir, "trips")
    }


@pytest.fixture(scope="module")
def training(supplied_dir):
    return [
        trip
        for trip in distinct_trips(supplied_dir).values()
        if trip["starttime"] < TRAIN_TEST_CUTOFF
    ]


@pytest.fixture(scope="module")
def output_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("studies"))


@pytest.fixture(scope="module")
def scored(spark, supplied_dir, output_dir):
    """Return a function that runs a job on the supplied feeds and memoizes the result."""
    return cache(lambda job: job(spark, supplied_dir, output_dir=output_dir))


def read_quality_metrics(spark, output_dir, model_name):
    return Table(spark, f"{output_dir}/{model_name}/quality").read().first()


def columns(df, *column_names):
    return (np.array(values) for values in zip(*rows_of(df, *column_names)))


def root_mean_square(errors):
    return np.sqrt(np.mean(np.square(errors)))


def test_duration_model_beats_median_baseline(spark, scored, training, output_dir):
    actual, predicted = columns(
        scored(jobs.predict_trip_duration), "actual_seconds", "predicted_seconds"
    )
    one_way_trips = [
        trip for trip in training if trip["start_station_id"] != trip["end_station_id"]
    ]
    baseline_mae = np.abs(
        actual - np.median([trip["duration_seconds"] for trip in one_way_trips])
    ).mean()
    mae = np.abs(actual - predicted).mean()
    assert mae <= 0.6 * baseline_mae
    assert read_quality_metrics(spark, output_dir, "trip_durations")[
        1:
    ] == pytest.approx((mae, baseline_mae), rel=1e-3)


def test_user_type_classifier_meets_auc_threshold(spark, scored, output_dir):
    predictions_df = scored(jobs.classify_user_type)
    usertype, probability, predicted = columns(
        predictions_df, "usertype", "customer_probability", "predicted_usertype"
    )
    margins = (
        probability[usertype == "Customer", None]
        - probability[usertype == "Subscriber"]
    )
    auc = np.mean(np.sign(margins)) / 2 + 0.5
    assert auc >= 0.9
    assert read_quality_metrics(
        spark, output_dir, "rider_types"
    ).area_under_roc == pytest.approx(auc, abs=1e-3)
    assert np.array_equal(predicted == "Customer", probability >= 0.5)


def test_age_imputation_beats_mean_baseline(spark, scored, training, output_dir):
    actual, estimated = columns(
        scored(jobs.impute_rider_ages).dropna(), "recorded_age", "estimated_age"
    )
    baseline_rmse = root_mean_square(
        actual - np.mean([age for age in map(recorded_age, training) if age])
    )
    rmse = root_mean_square(actual - estimated)
    assert rmse <= 0.95 * baseline_rmse
    assert read_quality_metrics(spark, output_dir, "rider_ages")[1:] == pytest.approx(
        (rmse, baseline_rmse)
    )


def test_destination_model_beats_popularity_baseline(
    spark, scored, training, output_dir
):
    predictions = scored(jobs.predict_trip_destination)
    predictions = rows_of(
        predictions, "end_station_id", "first_guess", "second_guess", "third_guess"
    )
    top_destinations = dict(
        Counter(trip["end_station_id"] for trip in training).most_common(3)
    )
    baseline_hit_rate = np.mean([row[0] in top_destinations for row in predictions])
    hit_rate = np.mean([row[0] in row[1:] for row in predictions])
    assert hit_rate >= baseline_hit_rate + 0.1
    assert all(len(set(row[1:])) == 3 for row in predictions)
    assert read_quality_metrics(spark, output_dir, "trip_destinations")[
        1:
    ] == pytest.approx((hit_rate, baseline_hit_rate))


@pytest.mark.parametrize("job", TARGET_OVERRIDES)
def test_predictions_are_independent_of_row_order_and_held_out_targets(
    spark, supplied_dir, scored, tmp_path, job
):
    trips = distinct_trips(supplied_dir)
    modified_records = [
        (
            row | TARGET_OVERRIDES[job](row)
            if row["starttime"] >= TRAIN_TEST_CUTOFF
            else row
        )
        for row in run_sql(
            supplied_dir, "FROM trip_records ORDER BY hash(bikeid)"
        ).to_pylist()
        if tuple(row[name] for name in ROW_KEYS) in trips
    ]
    column_names = (*ROW_KEYS, *SCORING_RULES[job][1])
    rescored_df = job(spark, write_feeds(tmp_path, trip_records=modified_records))
    assert rows_of(rescored_df, *column_names) == rows_of(scored(job), *column_names)


@pytest.mark.parametrize("job", SCORING_RULES)
def test_each_edge_case_trip_gets_one_prediction_within_bounds(spark, awkward_dir, job):
    is_scored, bounds = SCORING_RULES[job]
    predictions_df = job(spark, awkward_dir)
    expected = sorted(
        key for key, trip in distinct_trips(awkward_dir).items() if is_scored(trip)
    )
    assert rows_of(predictions_df, *ROW_KEYS) == expected
    for column, (lower, upper) in bounds.items():
        assert all(
            lower <= value <= upper for (value,) in rows_of(predictions_df, column)
        )


@pytest.mark.parametrize(
    "job, untrained, from_one_trip",
    [
        (jobs.predict_trip_duration, (None,), (300,)),
        (jobs.classify_user_type, (0.5,), (0,)),
        (jobs.impute_rider_ages, (35,), (45,)),
        (jobs.predict_trip_destination, (None, None, None), ("B", None, None)),
    ],
)
def test_predictions_with_empty_or_single_row_training_set(
    spark, tmp_path, job, untrained, from_one_trip
):
    holdout_trip = record(
        "2026-02-01", route="XY", start_latitude=None, gender=None, birth_year=None
    )
    train_trip = record("2025-02-01", seconds=300, birth_year=1980)
    for name, records, expected in [
        ("none", [holdout_trip], untrained),
        ("one", [train_trip, holdout_trip], from_one_trip),
    ]:
        predictions_df = job(spark, write_feeds(tmp_path / name, trip_records=records))
        assert rows_of(predictions_df, *SCORING_RULES[job][1]) == [expected]


def test_forecast_beats_seasonal_naive_baseline_without_leakage(
    spark, supplied_dir, scored, tmp_path
):
    counts = Counter(
        (t["start_station_id"], t["trip_date"])
        for t in get_reference_rows(supplied_dir, "trips")
    )
    forecast_dates = [
        datetime(2026, 6, 1).date() + timedelta(offset) for offset in range(14)
    ]
    expected = [
        (
            station,
            day,
            counts[station, day],
            counts[station, forecast_dates[offset % 7] - timedelta(7)],
        )
        for station in sorted(
            {name for name, day in counts if (day.year, day.month) == (2026, 5)}
        )
        for offset, day in enumerate(forecast_dates)
    ]
    forecast_df = scored(jobs.forecast_station_departures)
    assert rows_of(forecast_df.drop("predicted_departures")) == expected
    actual, naive, predicted = columns(
        forecast_df, "actual_departures", "naive_departures", "predicted_departures"
    )
    assert predicted.min() >= 0
    assert root_mean_square(predicted - actual) < 0.85 * root_mean_square(
        naive - actual
    )

    history = run_sql(
        supplied_dir, "FROM trip_records WHERE starttime < '2026-06-01'"
    ).to_pylist()
    history_only_df = jobs.forecast_station_departures(
        spark, write_feeds(tmp_path, trip_records=history)
    )
    assert rows_of(history_only_df.drop("actual_departures")) == rows_of(
        forecast_df.drop("actual_departures")
    )


def test_forecast_uses_multi_year_history(spark, tmp_path):
    weekday_trips = [record("2026-05-25 08:00"), record("2023-01-02 08:00")]
    saturday_filter = "forecast_date = '2026-06-06'"
    weekday_only_df, with_old_weekend_df = (
        jobs.forecast_station_departures(
            spark, write_feeds(tmp_path / name, trip_records=rows)
        )
        for name, rows in (
            ("without", weekday_trips),
            ("with", [*weekday_trips, record("2023-06-03 08:00")]),
        )
    )
    assert weekday_only_df.filter(saturday_filter).first().predicted_departures == 0
    assert with_old_weekend_df.filter(saturday_filter).first().predicted_departures > 0


def test_clusters_are_compact_deterministic_and_persisted(
    spark, supplied_dir, scored, output_dir
):
    counts = Counter(
        (t["start_station_id"], t["hour_of_day"])
        for t in get_reference_rows(supplied_dir, "trips")
    )
    hourly_counts = {
        station: [counts[station, hour] for hour in range(24)]
        for station, _ in sorted(counts)
    }
    hourly_counts = {
        station: departures
        for station, departures in hourly_counts.items()
        if sum(departures) >= 20
    }
    clusters_df = scored(jobs.cluster_station_profiles)
    assert rows_of(clusters_df, "station_id", "departures", "peak_hour") == [
        (station, sum(departures), np.argmax(departures))
        for station, departures in hourly_counts.items()
    ]

    _, cluster_ids, actual_distances = columns(
        clusters_df, "station_id", "cluster_id", "distance_to_centre"
    )
    profiles = np.array(
        [
            np.divide(departures, sum(departures))
            for departures in hourly_counts.values()
        ]
    )
    centroids = np.array(
        [profiles[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distance_matrix = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert np.array_equal(distance_matrix.argmin(axis=1), cluster_ids)
    assert actual_distances == pytest.approx(distance_matrix.min(axis=1))
    assert np.sum(actual_distances**2) <= 0.85 * np.sum(
        (profiles - profiles.mean(axis=0)) ** 2
    )
    stored_centroids = rows_of(
        Table(spark, f"{output_dir}/cluster_centres").read(), "cluster_id", "centre"
    )
    assert np.array([centroid for _, centroid in stored_centroids]) == pytest.approx(
        centroids
    )
    assert rows_of(jobs.cluster_station_profiles(spark, supplied_dir)) == rows_of(
        clusters_df
    )


@pytest.mark.parametrize(
    "hours, expected", [([8, 8], 1), ([8, 8, 9], 2), ([1, 2, 3] + [4] * 30, 4)]
)
def test_cluster_count_is_reduced_only_when_too_few_distinct_profiles(
    spark, hours, expected
):
    records = [
        record(f"2026-05-04 {hour:02d}:00", route=(f"station {number}", "B"))
        for number, hour in enumerate(hours)
    ]
    profiles_df = clusters.build_hourly_profiles(
        filter_valid_trips(make_feed_df(spark, records)), min_departures=1
    )
    assert {
        row.cluster_id
        for row in clusters.cluster_stations(profiles_df).stations.collect()
    } == set(range(expected))


def test_empty_cluster_is_reseeded_with_farthest_profile(spark):
    hour_by_station = {"a": 8, "b": 8, "c": 8, "d": 9, "e": 9, "f": 10}
    records = [
        record(f"2026-05-04 {hour:02d}:00", route=(station, "B"))
        for station, hour in hour_by_station.items()
    ]
    profiles_df = clusters.build_hourly_profiles(
        filter_valid_trips(make_feed_df(spark, records)), min_departures=1
    )
    reseeded_df = clusters.reseed_empty_clusters(
        profiles_df.selectExpr("*", "0 AS cluster_id"), [1, 2]
    )
    assert [
        cluster_id for _, cluster_id in rows_of(reseeded_df, "station_id", "cluster_id")
    ] == [0, 0, 0, 2, 2, 1]
