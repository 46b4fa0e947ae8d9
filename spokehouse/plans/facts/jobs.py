"""Jobs that build and query the trip fact table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, to_date

from spokehouse.plans.common import REPORTING_DATE, resolve_output_dir, read_facts
from spokehouse.sources.feeds import LINEAGE_COLUMNS, ROW_KEYS, TRIP_RECORDS
from spokehouse.sources.tables import Table
from spokehouse.warehouse.models import fact_table, facts_by_month
from spokehouse.warehouse.months import read_facts_between


def _write_fact_table(
    spark: SparkSession, data_dir: str, output_dir: str | None, as_of: date
) -> Table:
    table = fact_table(spark, resolve_output_dir(spark, output_dir))
    table.replace(facts_by_month(TRIP_RECORDS.read(spark, data_dir), as_of))
    return table


def build_trip_facts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Write the fact table partitioned by year and month, and return each trip's keys, distance and pace.

    The table also contains the time, class and rider attributes returned by the other fact jobs.
    """
    return (
        _write_fact_table(spark, data_dir, output_dir, as_of)
        .read()
        .select(
            "trip_id",
            "route_id",
            "starttime",
            "stoptime",
            "trip_year",
            "trip_month",
            "duration_seconds",
            "approx_distance_km",
            "minutes_per_km",
            "start_station_id",
            "start_station_name",
            "end_station_id",
            "end_station_name",
            "start_latitude",
            "start_longitude",
            "end_latitude",
            "end_longitude",
            "bikeid",
            "original_usertype",
            "usertype",
            "birth_year",
            "gender",
            "trip_type",
            *LINEAGE_COLUMNS,
        )
    )


def fact_time_dimensions(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return each trip's date parts, peak period, season, partition keys and data freshness."""
    return read_facts(spark, data_dir, as_of).select(
        *ROW_KEYS,
        "starttime",
        "trip_year",
        "trip_month",
        "trip_day",
        "hour_of_day",
        "minute_of_hour",
        "month_name",
        "day_of_week",
        "day_type",
        "is_weekend",
        "peak_period",
        "day_segment",
        "season",
        "month_partition_key",
        "week_partition_key",
        "data_freshness",
    )


def fact_trip_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's duration buckets, trip profile and operational value."""
    return read_facts(spark, data_dir).select(
        *ROW_KEYS,
        "duration_seconds",
        "duration_bucket",
        "duration_sub_bucket",
        "trip_profile",
        "operational_value",
        "duration_validation",
        "data_quality_tier",
    )


def fact_rider_attributes(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return each trip's rider age and age group in the reporting year, and gender labels."""
    return read_facts(spark, data_dir, as_of).select(
        *ROW_KEYS,
        "birth_year",
        "age",
        "age_group",
        "gender",
        "gender_category",
        "gender_text",
    )


def read_fact_period(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    first_day: date = date(2026, 3, 15),
    last_day: date = date(2026, 5, 14),
) -> DataFrame:
    """Write the fact table, then aggregate a date range by day, reading only its month partitions."""
    return (
        read_facts_between(
            _write_fact_table(spark, data_dir, output_dir, as_of), first_day, last_day
        )
        .groupBy(to_date("starttime").alias("trip_date"))
        .agg(
            count("*").alias("trip_count"),
            F.sum("duration_seconds").alias("total_seconds"),
            count_distinct("bikeid").alias("bikes_used"),
            count_distinct("start_station_id").alias("stations_used"),
        )
    )
