"""Build the trip fact table: valid trips with their keys, measures and labels."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    dayofmonth,
    dayofweek,
    expr,
    hour,
    lit,
    md5,
    minute,
    try_divide,
    when,
)

from spokehouse.functions import clock, periods, riders
from spokehouse.functions.geo import distance_km
from spokehouse.functions.rules import label_by_hour, case_when, label_by_threshold
from spokehouse.sources.feeds import LINEAGE_COLUMNS, ROW_KEYS

MIN_TRIP_SECONDS = 60
MAX_TRIP_SECONDS = 14_400
IS_VALID_DURATION = (
    f"duration_seconds >= {MIN_TRIP_SECONDS} AND duration_seconds <= {MAX_TRIP_SECONDS}"
)
IS_VALID_TRIP = f"start_station_id IS NOT NULL AND end_station_id IS NOT NULL AND {IS_VALID_DURATION}"

# The id that source feeds use for an unknown bike.
PLACEHOLDER_BIKE_ID = "0"

ROUTE_KEYS = ("start_station_id", "end_station_id")
MONTH_KEYS = ("trip_year", "trip_month")

# Published labels. Duration buckets are keyed by exclusive upper bound in seconds, and freshness
# labels by maximum age in days.
DURATION_BUCKETS = {
    300: "0-5 min (Quick Ride)",
    600: "5-10 min (Short Commute)",
    900: "10-15 min (Standard Trip)",
    1200: "15-20 min (Extended Ride)",
    1800: "20-30 min (Leisure)",
    2700: "30-45 min (Long Ride)",
    3600: "45-60 min (Tour)",
    7200: "1-2 hours (Extended Tour)",
}
DURATION_SUB_BUCKETS = {
    180: "Micro Ride (<3min)",
    601: "Short Ride (3-10min)",
    1801: "Standard Ride (10-30min)",
    3601: "Long Ride (30-60min)",
}
TRIP_PROFILE_RULES = [
    ("duration_seconds < 300", "Quick Ride"),
    (
        "duration_seconds <= 1800 AND hour_of_day >= 7 AND hour_of_day <= 19",
        "Prime Commute",
    ),
    ("duration_seconds > 1800 AND is_weekend", "Weekend Leisure"),
]
OPERATIONAL_VALUES = {
    periods.MORNING_PEAK: "Morning Peak Quality",
    periods.EVENING_PEAK: "Evening Peak Quality",
}
FRESHNESS_LABELS = {
    7: "Recent (Last 7 Days)",
    30: "Current (Last 30 Days)",
    90: "Recent Historical (Last 90 Days)",
}

FACT_COLUMNS = (
    "trip_id",
    "route_id",
    "starttime",
    "stoptime",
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
    "season",
    "day_segment",
    "month_partition_key",
    "week_partition_key",
    "duration_seconds",
    "duration_bucket",
    "duration_sub_bucket",
    "duration_validation",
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
    "gender_text",
    "gender_category",
    "age",
    "age_group",
    "trip_type",
    "trip_profile",
    "data_quality_tier",
    "operational_value",
    "data_freshness",
    *LINEAGE_COLUMNS,
)


def with_duration(records: DataFrame) -> DataFrame:
    return records.withColumn(
        "duration_seconds", clock.seconds_between("starttime", "stoptime")
    )


def with_month_keys(df: DataFrame, timestamp_col: str = "starttime") -> DataFrame:
    """Add the year and month partition columns. Both are 0 when the timestamp is null."""
    return df.withColumns(
        {
            "trip_year": expr(f"coalesce(year({timestamp_col}), 0)"),
            "trip_month": expr(f"coalesce(month({timestamp_col}), 0)"),
        }
    )


def filter_valid_trips(records: DataFrame) -> DataFrame:
    """Keep records with both station ids and a duration of one minute to four hours.

    Adds ``duration_seconds`` and standardises ``usertype``, keeping ``original_usertype``.
    Does not deduplicate.
    """
    return (
        with_duration(records)
        .filter(IS_VALID_TRIP)
        .withColumns(
            {
                "original_usertype": col("usertype"),
                "usertype": riders.rider_type("usertype"),
            }
        )
    )


def filter_one_way_trips(trips: DataFrame) -> DataFrame:
    """Keep trips whose start and end stations differ."""
    return trips.filter("start_station_id <> end_station_id")


def deduplicate_by_row_key(trips: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the row key and ``columns``, dropping duplicates so each source row appears once."""
    return trips.select(*ROW_KEYS, *columns).distinct()


def trip_id() -> Column:
    """Return the trip surrogate key. It excludes the file name, so a copied file has the same keys."""
    return md5(
        concat_ws(
            "|",
            clock.format_timestamp_millis("starttime"),
            clock.format_timestamp_millis("stoptime"),
            coalesce("bikeid", lit("")),
            *ROUTE_KEYS,
            col("file_row_number").cast("string"),
        )
    )


def route_id() -> Column:
    """Return the route surrogate key, which is null for round trips."""
    return when(
        expr("start_station_id <> end_station_id"), md5(concat_ws("|", *ROUTE_KEYS))
    )


def build_duration_buckets(seconds_col: str) -> dict[str, Column]:
    """Return the fine-grained and coarse-grained bucket columns for a duration."""
    return {
        "duration_bucket": label_by_threshold(
            seconds_col, "<", DURATION_BUCKETS, "2+ hours (Premium Rental)"
        ),
        "duration_sub_bucket": label_by_threshold(
            seconds_col, "<", DURATION_SUB_BUCKETS, "Extended Ride (>60min)"
        ),
    }


def _build_trip_columns() -> dict[str, Column]:
    distance = distance_km(
        "start_latitude", "start_longitude", "end_latitude", "end_longitude"
    )
    return {
        "trip_id": trip_id(),
        "route_id": route_id(),
        "approx_distance_km": F.round(distance, 2),
        "minutes_per_km": F.round(
            try_divide(col("duration_seconds") / 60, distance), 2
        ),
        "trip_type": case_when(
            [("start_station_id = end_station_id", "Round Trip")], "Point-to-Point"
        ),
    }


def _build_calendar_columns(as_of: date) -> dict[str, Column]:
    return {
        "trip_day": dayofmonth("starttime"),
        "hour_of_day": hour("starttime"),
        "minute_of_hour": minute("starttime"),
        "day_of_week": dayofweek("starttime"),
        "is_weekend": clock.is_weekend("starttime"),
        "month_partition_key": clock.month_start("starttime").cast("timestamp_ntz"),
        "week_partition_key": clock.truncate_to_week("starttime").cast("timestamp_ntz"),
        "days_ago": clock.days_before(as_of, "starttime"),
    }


def _build_rider_columns(as_of: date) -> dict[str, Column]:
    gender = riders.gender_label("gender")
    return {
        "age": riders.age("birth_year", as_of.year),
        "age_group": riders.age_group("birth_year", as_of.year),
        "gender_category": gender,
        "gender_text": gender,
    }


def _build_label_columns() -> dict[str, Column]:
    return {
        "month_name": clock.month_name("trip_month"),
        "day_type": periods.day_type(col("is_weekend")),
        "peak_period": periods.peak_period("hour_of_day"),
        "day_segment": periods.day_segment("hour_of_day"),
        "season": periods.season("trip_month"),
        "data_freshness": label_by_threshold(
            "days_ago", "<=", FRESHNESS_LABELS, "Historical"
        ),
        **build_duration_buckets("duration_seconds"),
        "trip_profile": case_when(TRIP_PROFILE_RULES, "Standard Trip"),
        "operational_value": label_by_hour(
            "hour_of_day", OPERATIONAL_VALUES, "Standard Record"
        ),
        # Every valid trip qualifies for the top tier of these two labels, so they are constants.
        "duration_validation": lit("Normal Duration"),
        "data_quality_tier": lit("High Quality"),
    }


def enrich_trips(trips: DataFrame, as_of: date) -> DataFrame:
    """Derive the fact columns, preserving partitioning and row order.

    Expects the output of :func:`filter_valid_trips` and :func:`with_month_keys`.
    """
    return (
        trips.withColumns(
            {
                **_build_trip_columns(),
                **_build_calendar_columns(as_of),
                **_build_rider_columns(as_of),
            }
        )
        .withColumns(_build_label_columns())
        .selectExpr(*FACT_COLUMNS)
    )


def build_trip_facts(records: DataFrame, as_of: date) -> DataFrame:
    """Build one fact row per valid trip from trip records or staged trips, without a shuffle."""
    return enrich_trips(with_month_keys(filter_valid_trips(records)), as_of)
