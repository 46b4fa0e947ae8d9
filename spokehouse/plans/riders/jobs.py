"""Jobs that analyze rider segments, usage patterns and trip durations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators import durations, ridership
from spokehouse.plans.common import REPORTING_DATE, read_facts, read_trips
from spokehouse.warehouse.models import publish_durations, publish_users


def trip_duration_analysis(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORTING_DATE,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the duration KPI view and return trip counts, rider ages and trip shares per group.

    Trips are grouped by duration bucket, rider type, day type, hour and month. The view also
    includes each group's rankings and pattern labels.
    """
    facts_df = read_facts(spark, data_dir, as_of, warehouse_dir)
    return publish_durations(facts_df, as_of).select(
        *durations.GROUP_KEYS,
        "trip_count",
        "unique_start_stations",
        "unique_end_stations",
        "avg_rider_age",
        "avg_duration_minutes",
        "min_duration_minutes",
        "max_duration_minutes",
        "pct_of_total_trips",
    )


def duration_cell_rankings(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORTING_DATE,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Rank the duration view's groups within their bucket, rider type, season and month."""
    facts_df = read_facts(spark, data_dir, as_of, warehouse_dir)
    return durations.compute_duration_kpis(facts_df, as_of).select(
        *durations.GROUP_KEYS,
        "trip_count",
        "season",
        "month_name",
        "quarter",
        "year_month",
        *durations.RANK_PARTITION_KEYS,
        "volume_category",
        "time_recency",
    )


def duration_cell_patterns(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Label the duration view's groups with ride pattern, duration profile and time of day."""
    facts_df = read_facts(spark, data_dir, warehouse_dir=warehouse_dir)
    return durations.compute_duration_kpis(facts_df, REPORTING_DATE).select(
        *durations.GROUP_KEYS,
        "duration_profile",
        "ride_pattern",
        "avg_duration_per_station",
        "peak_period",
        "day_segment",
        "hour_segment",
    )


def duration_band_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORTING_DATE,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Return the distribution of trips across four duration bands, with the mean rider age."""
    facts_df = read_facts(spark, data_dir, as_of, warehouse_dir)
    return durations.summarize_duration_bands(facts_df)


def user_type_analysis(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORTING_DATE,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the rider KPI view and return usage metrics by minute, rider type and gender.

    The view also includes the monthly summary and intensity labels for each row.
    """
    facts_df = read_facts(spark, data_dir, as_of, warehouse_dir)
    return publish_users(facts_df, as_of).select(
        *ridership.RIDER_MINUTE_KEYS,
        "hourly_trips",
        "unique_bikes_used",
        "unique_start_stations",
        "unique_end_stations",
        "hourly_avg_duration",
        "hourly_min_duration",
        "hourly_max_duration",
        "hourly_avg_age",
        "age_std_dev",
        *ridership.RIDE_LENGTH_CONDITIONS,
        "total_trips",
        "pct_of_user_total",
    )


def user_month_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORTING_DATE,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Roll up the rider view's per-minute rows to monthly totals and peak shares."""
    facts_df = read_facts(spark, data_dir, as_of, warehouse_dir)
    return ridership.compute_monthly_rider_kpis(facts_df).select(
        *ridership.RIDER_MONTH_KEYS,
        "season",
        "total_trips",
        "total_bikes_used",
        "total_start_stations_used",
        "total_end_stations_used",
        "overall_avg_duration",
        "overall_avg_age",
        "peak_trips",
        "off_peak_trips",
        "pct_peak_trips",
        "total_quick_rides",
        "total_short_rides",
        "total_medium_rides",
        "total_long_rides",
        "active_days",
        "active_hours",
    )


def user_minute_intensity(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORTING_DATE,
    warehouse_dir: str | None = None
) -> DataFrame:
    """Flag minutes in the rider view with higher traffic than usual for their rider type and hour."""
    facts_df = read_facts(spark, data_dir, as_of, warehouse_dir)
    return ridership.compute_rider_kpis(facts_df, as_of, by_sets=False).select(
        *ridership.RIDER_MINUTE_KEYS,
        "hourly_trips",
        "peak_period_detail",
        "usage_pattern",
        "traffic_intensity",
        "trips_per_bike_per_hour",
        "data_recency",
        "gender_text",
        "day_type",
        "day_segment",
    )


def user_type_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare subscriber and casual rider trips by time of day."""
    return ridership.trips_by_time_of_day(read_trips(spark, data_dir))


def ridership_cube(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute dashboard totals for every combination of year, rider type, gender and day type."""
    facts_df = read_facts(spark, data_dir, warehouse_dir=warehouse_dir)
    return ridership.build_ridership_cube(facts_df)
