"""Jobs that train a model on earlier trips, save it, and score later trips with the saved model.

Under ``<output_dir>/<model_name>`` each job writes a ``model-...`` directory and two tables:
``predictions`` and ``quality``, which compares the holdout error with that of a simple baseline.
"""

import logging
from collections.abc import Callable
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from spokehouse.functions.clock import start_of_day
from spokehouse.learning import clusters, destinations, forecast, trips
from spokehouse.operators.facts import (
    ROUTE_KEYS,
    filter_one_way_trips,
    deduplicate_by_row_key,
)
from spokehouse.operators.flows import count_daily_departures
from spokehouse.plans.common import resolve_output_dir, read_trips, overwrite_and_read
from spokehouse.sources.feeds import ROW_KEYS
from spokehouse.sources.tables import Table
from spokehouse.sources.workspace import materialize

log = logging.getLogger(__name__)

TRAIN_BEFORE = date(2026, 1, 1)


class _ModelStore:
    """Storage for one model, its predictions and its evaluation metrics."""

    def __init__(self, spark: SparkSession, output_dir: str | None, model_name: str):
        self._spark = spark
        self._folder = f"{resolve_output_dir(spark, output_dir)}/{model_name}"
        self.model = f"{self._folder}/model-{uuid4().hex}"

    def conclude(
        self, scored_df: DataFrame, evaluate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        predictions_table = Table(self._spark, f"{self._folder}/predictions")
        predictions_table.replace(scored_df, model=self.model)
        metrics_df = overwrite_and_read(
            evaluate(predictions_table.read()),
            Table(self._spark, f"{self._folder}/quality"),
        )
        if log.isEnabledFor(logging.INFO):
            log.info(
                "held-out quality of %s: %s", self.model, metrics_df.first().asDict()
            )
        return predictions_table.read()


def _starts_before(cutoff_date: date) -> Column:
    return col("starttime") < start_of_day(cutoff_date)


def predict_trip_duration(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    train_before: date = TRAIN_BEFORE,
) -> DataFrame:
    """Predict the duration of trips between two different stations."""
    store = _ModelStore(spark, output_dir, "trip_durations")
    features_df = materialize(
        trips.build_trip_features(filter_one_way_trips(read_trips(spark, data_dir)))
    )
    is_training = _starts_before(train_before)
    train_df = features_df.filter(is_training)
    trips.DURATION_MODEL.train(train_df, store.model)
    scored_df = trips.predict_durations(features_df.filter(~is_training), store.model)
    return store.conclude(
        scored_df.selectExpr(
            *ROW_KEYS, "duration_seconds AS actual_seconds", "predicted_seconds"
        ),
        partial(trips.duration_quality, training=train_df),
    )


def classify_user_type(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    train_before: date = TRAIN_BEFORE,
) -> DataFrame:
    """Classify riders as casual or subscriber for holdout trips and all trips with an unknown rider type."""
    store = _ModelStore(spark, output_dir, "rider_types")
    features_df = materialize(trips.build_trip_features(read_trips(spark, data_dir)))
    is_training = _starts_before(train_before) & (col("usertype") != "Unknown")
    trips.RIDER_TYPE_MODEL.train(features_df.filter(is_training), store.model)
    scored_df = trips.predict_rider_types(features_df.filter(~is_training), store.model)
    return store.conclude(
        scored_df.select(
            *ROW_KEYS, "usertype", "customer_probability", "predicted_usertype"
        ),
        trips.rider_type_quality,
    )


def impute_rider_ages(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    train_before: date = TRAIN_BEFORE,
) -> DataFrame:
    """Estimate rider age from trip features for holdout trips and all trips with no birth year."""
    store = _ModelStore(spark, output_dir, "rider_ages")
    features_df = materialize(trips.build_trip_features(read_trips(spark, data_dir)))
    is_training = _starts_before(train_before) & isnotnull("recorded_age")
    train_df = features_df.filter(is_training)
    trips.RIDER_AGE_MODEL.train(train_df, store.model)
    scored_df = trips.predict_ages(features_df.filter(~is_training), store.model)
    return store.conclude(
        scored_df.select(*ROW_KEYS, "recorded_age", "estimated_age"),
        partial(trips.age_quality, training=train_df),
    )


def predict_trip_destination(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    train_before: date = TRAIN_BEFORE,
) -> DataFrame:
    """Predict a trip's three most likely end stations at departure time, to anticipate arrivals."""
    store = _ModelStore(spark, output_dir, "trip_destinations")
    trips_df = deduplicate_by_row_key(
        read_trips(spark, data_dir), *ROUTE_KEYS, "starttime", "usertype"
    )
    is_training = _starts_before(train_before)
    destinations.train(trips_df.filter(is_training), store.model)
    scored_df = destinations.predict(trips_df.filter(~is_training), store.model)
    predictions_df = store.conclude(scored_df, destinations.quality)
    return predictions_df.select(
        *ROW_KEYS, *ROUTE_KEYS, *destinations.PREDICTION_COLUMNS
    )


def forecast_station_departures(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    first_day: date = date(2026, 6, 1),
    days: int = 14,
) -> DataFrame:
    """Forecast daily departures for every station active in the 31 days before ``first_day``.

    Each row includes the actual count and a seasonal naive baseline (the same weekday of the last week).
    """
    store = _ModelStore(spark, output_dir, "station_departures")
    departures_df = materialize(count_daily_departures(read_trips(spark, data_dir)))
    forecast.train(departures_df, first_day, store.model)
    forecast_df = forecast.predict(spark, store.model, first_day, days)
    return store.conclude(
        forecast.with_actuals_and_baseline(forecast_df, departures_df, first_day),
        forecast.quality,
    )


def cluster_station_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    groups: int = clusters.NUM_CLUSTERS,
) -> DataFrame:
    """Cluster stations by their hourly departure profile and write the cluster centroids."""
    clustering = clusters.cluster_stations(
        clusters.build_hourly_profiles(read_trips(spark, data_dir)), groups
    )
    Table(spark, f"{resolve_output_dir(spark, output_dir)}/cluster_centres").replace(
        clustering.centres
    )
    return clustering.stations
