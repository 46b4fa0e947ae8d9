"""Trip duration KPIs by rider type and time period."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, rank

from spokehouse.functions import periods
from spokehouse.functions.clock import month_name
from spokehouse.functions.ratios import ratio_in_hundredths, percent, ratio
from spokehouse.functions.rules import label_by_hour, case_when, label_by_threshold
from spokehouse.operators.facts import (
    DURATION_BUCKETS,
    DURATION_SUB_BUCKETS,
    MONTH_KEYS,
    build_duration_buckets,
)

GROUP_KEYS = (
    "duration_bucket",
    "duration_sub_bucket",
    "usertype",
    "day_type",
    "hour_of_day",
    "trip_month",
    "trip_year",
)

# Window partition keys for each rank column.
RANK_PARTITION_KEYS = {
    "bucket_popularity_rank": ("duration_bucket",),
    "user_type_rank": ("usertype",),
    "seasonal_rank": ("season",),
    "monthly_rank": ("trip_year", "trip_month"),
}

# Published labels. Volume categories are keyed by exclusive lower bound in trips, segments by hour
# range, and bands by inclusive upper bound in seconds.
VOLUME_CATEGORIES = {1000: "High Volume", 500: "Medium Volume", 100: "Low Volume"}
HOUR_SEGMENTS = {
    (0, 5): "Late Night (0-5)",
    (6, 10): "Morning (6-10)",
    (11, 15): "Afternoon (11-15)",
    (16, 20): "Evening (16-20)",
}
DURATION_BANDS = {899: "<15 min", 1799: "15-30 min", 3600: "30-60 min"}
DURATION_PROFILE_RULES = [
    ("avg_duration_minutes < 10", "Quick Trips"),
    ("avg_duration_minutes <= 20", "Standard Trips"),
    ("avg_duration_minutes <= 40", "Extended Trips"),
]
RIDE_PATTERN_RULES = [
    ("avg_duration_minutes < 5", "Quick Commute"),
    ("avg_duration_minutes > 30 AND day_type = 'Weekend'", "Leisurely Weekend Ride"),
    (
        "avg_duration_minutes BETWEEN 10 AND 20 AND usertype = 'Subscriber'",
        "Standard Commute",
    ),
]

VIEW_COLUMNS = (
    *GROUP_KEYS,
    "peak_period",
    "season",
    "day_segment",
    "trip_count",
    "unique_start_stations",
    "unique_end_stations",
    "avg_rider_age",
    "avg_duration_minutes",
    "min_duration_minutes",
    "max_duration_minutes",
    "pct_of_total_trips",
    *RANK_PARTITION_KEYS,
    "volume_category",
    "duration_profile",
    "time_recency",
    "month_name",
    "quarter",
    "year_month",
    "hour_segment",
    "avg_duration_per_station",
    "ride_pattern",
)


def _aggregate_group_totals(facts: DataFrame) -> DataFrame:
    # Group by numeric keys and add the labels afterwards to keep long strings out of the shuffles.
    thresholds = sorted({*DURATION_BUCKETS, *DURATION_SUB_BUCKETS})
    bucket_index = expr(
        " + ".join(f"INT(duration_seconds >= {threshold})" for threshold in thresholds)
    )
    group_totals = facts.groupBy(
        bucket_index, "usertype", "is_weekend", "hour_of_day", *MONTH_KEYS
    ).agg(
        count("*").alias("trip_count"),
        # Set sizes are bounded by the station count. Two distinct counts would triple the input rows.
        expr("BIGINT(size(collect_set(start_station_id))) AS unique_start_stations"),
        expr("BIGINT(size(collect_set(end_station_id))) AS unique_end_stations"),
        ratio("sum(age)", "count(*)").alias("avg_rider_age"),
        ratio_in_hundredths("sum(duration_seconds)", "60 * count(*)").alias(
            "minutes_x100"
        ),
        F.min("duration_seconds").alias("shortest"),
        F.max("duration_seconds").alias("longest"),
    )
    return group_totals.withColumns(
        {
            **build_duration_buckets("shortest"),
            "day_type": periods.day_type(col("is_weekend")),
            "season": periods.season("trip_month"),
            "min_duration_minutes": ratio("shortest", "60"),
            "max_duration_minutes": ratio("longest", "60"),
        }
    )


def _build_calendar_labels(as_of: date) -> dict[str, Column]:
    return {
        "peak_period": periods.peak_period("hour_of_day"),
        "day_segment": periods.day_segment("hour_of_day"),
        "hour_segment": label_by_hour("hour_of_day", HOUR_SEGMENTS, "Night (21-23)"),
        "month_name": month_name("trip_month"),
        "quarter": expr("concat('Q', (trip_month + 2) DIV 3)"),
        "year_month": expr("concat(trip_year, '-', lpad(trip_month, 2, '0'))"),
        "time_recency": periods.month_recency("trip_year", "trip_month", as_of),
    }


def compute_duration_kpis(facts: DataFrame, as_of: date) -> DataFrame:
    """Return ranked and labelled KPIs per duration bucket, rider type, day type, hour and month.

    A month has fewer than 2,000 groups regardless of trip volume, so window partitions stay small.
    """
    rank_columns = {
        name: rank()
        .over(Window.partitionBy(*partition_keys).orderBy(desc("trip_count")))
        .cast("long")
        for name, partition_keys in RANK_PARTITION_KEYS.items()
    }
    return (
        _aggregate_group_totals(facts)
        .withColumns(rank_columns)
        .withColumns(
            {
                "all_trips": facts.agg(count("*")).scalar(),
                "avg_duration_minutes": ratio("minutes_x100", "100"),
            }
        )
        .withColumns(
            {
                "pct_of_total_trips": percent("trip_count", "all_trips", decimals=3),
                "avg_duration_per_station": ratio(
                    "minutes_x100", "100 * unique_start_stations"
                ),
                "volume_category": label_by_threshold(
                    "trip_count", ">", VOLUME_CATEGORIES, "Niche"
                ),
                "duration_profile": case_when(DURATION_PROFILE_RULES, "Long Duration"),
                "ride_pattern": case_when(RIDE_PATTERN_RULES, "Regular Ride"),
                **_build_calendar_labels(as_of),
            }
        )
        .select(*VIEW_COLUMNS)
    )


def summarize_duration_bands(facts: DataFrame) -> DataFrame:
    """Return the trip count, share of trips and mean rider age for each of four duration bands."""
    band = label_by_threshold(
        "duration_seconds", "<=", DURATION_BANDS, ">60 min"
    ).alias("duration_bucket")
    # Grouping by age too lets the per-band aggregates and the grand total reuse one small shuffle.
    band_age_counts = facts.groupBy(band, "age").count()
    total_trips = band_age_counts.agg(F.sum("count")).scalar()
    return (
        band_age_counts.groupBy("duration_bucket")
        .agg(expr("sum(count) AS trip_count"), expr("sum(count * age) AS years"))
        .select(
            "duration_bucket",
            "trip_count",
            (100 * col("trip_count") / total_trips).alias("pct_of_total_trips"),
            expr("years / trip_count AS avg_rider_age"),
        )
    )
