"""Jobs that analyze route volumes, rider profiles, health and durations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators import routes
from spokehouse.operators.facts import IS_VALID_TRIP, ROUTE_KEYS, with_duration
from spokehouse.operators.payloads import TIMESTAMP_FIELDS, with_trip_fields
from spokehouse.plans.common import (
    REPORTING_DATE,
    resolve_output_dir,
    read_facts,
    read_stations,
    read_trips,
)
from spokehouse.sources import landing
from spokehouse.sources.extracts import CsvExtract
from spokehouse.sources.feeds import RAW_TRIPS
from spokehouse.sources.workspace import generate_temp_path
from spokehouse.warehouse.models import publish_routes


def popular_routes(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORTING_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Publish the route KPI view and return each route's volumes, ranks and station names.

    The view also includes rider profiles, tiers, health status and the query timestamp.
    """
    facts_df = read_facts(spark, data_dir, as_of, warehouse_dir)
    stations_df = read_stations(spark, data_dir, as_of, warehouse_dir)
    return publish_routes(facts_df, stations_df, as_of).select(
        "route_id",
        "start_station_id",
        "start_station_name",
        "start_station_tier",
        "end_station_id",
        "end_station_name",
        "end_station_tier",
        "trip_count",
        "unique_bikes_used",
        "overall_rank",
        "rank_from_start_station",
        "rank_to_end_station",
        "morning_peak_trips",
        "evening_peak_trips",
        "weekend_trips",
        "subscriber_trips",
        "customer_trips",
        "male_riders",
        "female_riders",
        "active_years",
        "active_months",
        "first_trip_date",
        "last_trip_date",
    )


def route_rider_profiles(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Classify routes as commuter, tourist or weekend by their trip shares per rider type and time period."""
    facts_df = read_facts(spark, data_dir, warehouse_dir=warehouse_dir)
    return routes.compute_route_metrics(facts_df, REPORTING_DATE).select(
        *ROUTE_KEYS,
        "trip_count",
        "pct_subscriber",
        "pct_customer",
        "pct_morning_peak",
        "pct_evening_peak",
        "pct_weekend",
        "pct_male",
        "pct_female",
        "route_profile",
    )


def route_volume_maturity(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Classify routes by volume, maturity and significance for network planning."""
    facts_df = read_facts(spark, data_dir, warehouse_dir=warehouse_dir)
    return routes.compute_route_metrics(facts_df, REPORTING_DATE).select(
        *ROUTE_KEYS,
        "trip_count",
        "active_months",
        "route_maturity",
        "route_volume_tier",
        "network_significance",
    )


def route_health_actions(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORTING_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Rate each route's health and efficiency, and recommend an action."""
    facts_df = read_facts(spark, data_dir, as_of, warehouse_dir)
    return routes.compute_route_metrics(facts_df, as_of).select(
        *ROUTE_KEYS,
        "route_health_status",
        "operational_recommendation",
        "route_efficiency_score",
    )


def route_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's mean duration and exact percentiles, compared with the reverse route."""
    return routes.compute_duration_stats(read_trips(spark, data_dir))


def trip_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose duration is unusually long or short for their route."""
    return routes.find_duration_outliers(read_trips(spark, data_dir))


def top_routes_from_raw(
    spark: SparkSession, data_dir: str, *, places: int = 10
) -> DataFrame:
    """Return each year's busiest routes directly from raw JSON files, without building any tables.

    The raw feed is first exported to JSON Lines files, which are then queried.
    """
    json_dir = generate_temp_path(spark, "raw-json")
    landing.write_raw_json(RAW_TRIPS.read(spark, data_dir), json_dir)
    raw_df = landing.read_raw_json(spark, json_dir).select("raw_data", "filename")
    trips_df = with_duration(
        with_trip_fields(raw_df, *TIMESTAMP_FIELDS, *ROUTE_KEYS)
    ).filter(IS_VALID_TRIP)
    return routes.get_top_routes_per_year(trips_df, places)


def export_route_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Export the routes, busiest first, as CSV files for a dashboard, and read the export back.

    The ``route_extract`` directory contains only the latest export.
    """
    facts_df = read_facts(spark, data_dir, as_of, warehouse_dir)
    stations_df = read_stations(spark, data_dir, as_of, warehouse_dir)
    routes_df = routes.compute_route_kpis(facts_df, stations_df, as_of).select(
        "start_station_id",
        "start_station_name",
        "end_station_id",
        "end_station_name",
        "trip_count",
        "last_trip_date",
    )
    numbered_df = routes.with_line_position(routes_df)
    extract = CsvExtract(spark, resolve_output_dir(spark, output_dir), "route_extract")
    extract.replace(numbered_df, "line_position")
    return extract.read(numbered_df.schema)
