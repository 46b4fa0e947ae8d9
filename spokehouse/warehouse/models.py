"""Storage layout, names and sort order of the warehouse's three tables and five views."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from spokehouse.operators.bikes import compute_bike_kpis
from spokehouse.operators.durations import compute_duration_kpis
from spokehouse.operators.facts import (
    MONTH_KEYS,
    enrich_trips,
    filter_valid_trips,
    with_month_keys,
)
from spokehouse.operators.flows import compute_hourly_kpis
from spokehouse.operators.ridership import compute_rider_kpis
from spokehouse.operators.routes import compute_route_kpis
from spokehouse.sources.tables import Table


def staged_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/staged")


def fact_table(
    spark: SparkSession, folder: str, max_rows_per_file: int | None = None
) -> Table:
    """Return the fact table, partitioned by year and month. Expects rows laid out by :func:`facts_by_month`."""
    return Table(
        spark,
        f"{folder}/facts",
        MONTH_KEYS,
        rebalance=False,
        max_rows_per_file=max_rows_per_file,
    )


def sort_latest_first(trips_df: DataFrame) -> DataFrame:
    """Sort within partitions by month, then descending start time: the row order of fact table files."""
    return trips_df.sortWithinPartitions(*MONTH_KEYS, desc("starttime"))


def facts_by_month(records: DataFrame, as_of: date) -> DataFrame:
    """Build trip facts, latest first, rebalanced so that a small month writes one file and a large one many.

    The shuffle and sort run before enrichment, while the rows are less than half as wide.
    """
    trips_df = with_month_keys(filter_valid_trips(records)).hint(
        "rebalance", *MONTH_KEYS
    )
    return enrich_trips(sort_latest_first(trips_df), as_of)


def station_table(spark: SparkSession, folder: str) -> Table:
    """Return the station dimension table, sorted with the busiest stations first."""
    return Table(spark, f"{folder}/stations", sort_by=[desc("total_trip_activities")])


def _publish_view(name: str, df: DataFrame) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_bikes(facts_df: DataFrame, as_of: date) -> DataFrame:
    """Publish the ``bike_utilization`` view, ordered by most trips, then latest activity."""
    sort_cols = desc("total_trips"), desc("last_activity_date")
    return _publish_view(
        "bike_utilization", compute_bike_kpis(facts_df, as_of).orderBy(*sort_cols)
    )


def publish_hourly(facts_df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Publish the ``hourly_station_activity`` view, latest hour first."""
    hourly_df = compute_hourly_kpis(facts_df, stations_df).orderBy(
        desc("activity_hour_ts")
    )
    return _publish_view("hourly_station_activity", hourly_df)


def publish_routes(
    facts_df: DataFrame, stations_df: DataFrame, as_of: date
) -> DataFrame:
    """Publish the ``popular_routes`` view, ordered by most trips, then latest trip."""
    sort_cols = desc("trip_count"), desc("last_trip_date")
    return _publish_view(
        "popular_routes",
        compute_route_kpis(facts_df, stations_df, as_of).orderBy(*sort_cols),
    )


def publish_durations(facts_df: DataFrame, as_of: date) -> DataFrame:
    """Publish the ``trip_duration_analysis`` view, ordered by latest month, most trips, then shortest bucket."""
    # Buckets do not overlap, so sorting by each group's minimum duration gives the bucket order.
    sort_cols = (
        desc("trip_year"),
        desc("trip_month"),
        desc("trip_count"),
        "min_duration_minutes",
    )
    return _publish_view(
        "trip_duration_analysis",
        compute_duration_kpis(facts_df, as_of).orderBy(*sort_cols),
    )


def publish_users(facts_df: DataFrame, as_of: date) -> DataFrame:
    """Publish the ``user_type_analysis`` view, latest hour first."""
    sort_cols = map(desc, ("trip_year", "trip_month", "trip_day", "hour_of_day"))
    return _publish_view(
        "user_type_analysis", compute_rider_kpis(facts_df, as_of).orderBy(*sort_cols)
    )


def publish_views(
    facts_df: DataFrame, stations_df: DataFrame, as_of: date
) -> dict[str, DataFrame]:
    """Publish all five KPI views in the session, and return them by model name."""
    return {
        "bikes": publish_bikes(facts_df, as_of),
        "hourly": publish_hourly(facts_df, stations_df),
        "routes": publish_routes(facts_df, stations_df, as_of),
        "durations": publish_durations(facts_df, as_of),
        "users": publish_users(facts_df, as_of),
    }
