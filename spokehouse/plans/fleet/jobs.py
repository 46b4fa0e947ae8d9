"""Jobs for fleet utilisation, maintenance and sizing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators import bikes, flows, rides
from spokehouse.plans.common import REPORTING_DATE, read_facts, read_trips
from spokehouse.sources.feeds import TRIP_RECORDS
from spokehouse.warehouse.models import publish_bikes


def bike_utilization(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORTING_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Publish the fleet KPI view, and return each bike's trips, hours, utilisation and ranks.

    The view also contains maintenance flags and efficiency profiles.
    """
    facts_df = read_facts(spark, data_dir, as_of, warehouse_dir)
    return publish_bikes(facts_df, as_of).select(
        "bikeid",
        "total_trips",
        "total_hours_in_use",
        "avg_trips_per_day",
        "avg_hours_per_day",
        "avg_trip_duration_minutes",
        "active_days",
        "active_months",
        "trips_per_active_day",
        "operational_days",
        "utilization_percentage",
        "overall_pct_subscriber",
        "total_subscriber_trips",
        "total_customer_trips",
        "max_daily_stations_used",
        "avg_daily_stations_used",
        "first_activity_date",
        "last_activity_date",
        "rank_by_trips",
        "rank_by_hours",
        "rank_by_daily_usage",
    )


def bike_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage per bike and day as the base table for fleet reports."""
    return bikes.aggregate_daily_usage(read_trips(spark, data_dir)).select(
        "bikeid",
        "trip_date",
        "trips_per_day",
        "total_hours_per_day",
        "avg_duration_seconds",
        "subscriber_trips",
        "customer_trips",
        "unique_start_stations",
        "unique_end_stations",
        "first_trip_time",
        "last_trip_time",
    )


def bike_maintenance_flags(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORTING_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Flag inactive and underused bikes for maintenance."""
    facts_df = read_facts(spark, data_dir, as_of, warehouse_dir)
    return bikes.compute_bike_kpis(facts_df, as_of).select(
        "bikeid",
        "total_trips",
        "idle_days",
        "utilization_percentage",
        "performance_tier",
        "maintenance_flag",
        "current_status",
    )


def bike_efficiency_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORTING_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return each bike's lifetime usage profile and efficiency score."""
    facts_df = read_facts(spark, data_dir, as_of, warehouse_dir)
    return bikes.compute_bike_kpis(facts_df, as_of).select(
        "bikeid",
        "bike_profile",
        "usage_pattern",
        "efficiency_score",
        "first_activity_month",
        "last_activity_month",
        "recent_month_name",
    )


def bike_idle_spells(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORTING_DATE,
    min_hours: int = rides.MIN_IDLE_HOURS,
) -> DataFrame:
    """Find where and how long bikes were idle for at least ``min_hours`` (default: a week), even if still idle."""
    return rides.find_idle_periods(TRIP_RECORDS.read(spark, data_dir), as_of, min_hours)


def bike_overlapping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides that start while the same bike is still in use, a sign of clock errors or shared ids."""
    return rides.find_overlapping_rides(TRIP_RECORDS.read(spark, data_dir))


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer truck moves from bikes whose start station differs from their previous end station."""
    return rides.relocations(TRIP_RECORDS.read(spark, data_dir))


def suspect_faulty_bikes(
    spark: SparkSession,
    data_dir: str,
    *,
    min_false_starts: int = rides.MIN_FALSE_STARTS,
) -> DataFrame:
    """Find bikes that consecutive riders immediately return to the same station."""
    return rides.find_false_start_runs(
        TRIP_RECORDS.read(spark, data_dir), min_false_starts
    )


def fleet_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per day, for fleet sizing."""
    return flows.compute_peak_concurrency(read_trips(spark, data_dir))


def fleet_monthly_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bikes that enter, remain in, return to and leave service each month."""
    return bikes.compute_monthly_turnover(read_trips(spark, data_dir))
