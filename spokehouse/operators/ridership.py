"""Rider KPIs: how subscribers and casual riders use the system."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, expr

from spokehouse.functions import periods
from spokehouse.functions.clock import is_weekend
from spokehouse.functions.ratios import ratio_in_hundredths, percent, ratio
from spokehouse.functions.riders import gender_label
from spokehouse.functions.rules import label_by_hour, label_by_threshold

RIDER_MINUTE_KEYS = (
    "usertype",
    "trip_year",
    "trip_month",
    "trip_day",
    "hour_of_day",
    "minute_of_hour",
    "gender",
)
RIDER_MONTH_KEYS = ("usertype", "trip_year", "trip_month", "gender")
CUBE_DIMENSIONS = ("trip_year", "usertype", "gender_category", "day_type")

# A ride of exactly 900 seconds counts as both short and medium.
RIDE_LENGTH_CONDITIONS = {
    "quick_rides": "duration_seconds < 300",
    "short_rides": "duration_seconds >= 300 AND duration_seconds <= 900",
    "medium_rides": "duration_seconds >= 900 AND duration_seconds <= 1800",
    "long_rides": "duration_seconds > 1800",
}

# In this view all daytime hours count as peak. Those between the rush hours also count as off-peak.
IS_PEAK = "hour_of_day >= 6 AND hour_of_day <= 21"
IS_OFF_PEAK = "hour_of_day IN (6, 10, 11, 15, 16, 20, 21)"

# Published labels, keyed by hour range and by exclusive lower bound on trips per minute.
PEAK_DETAIL_LABELS = {
    (0, 5): "Late Night",
    (7, 7): "Early Morning Peak (7 AM)",
    (8, 8): "Core Morning Peak (8 AM)",
    (9, 9): "Late Morning Peak (9 AM)",
    (12, 14): "Lunch Peak",
    (17, 17): "Early Evening Peak (5 PM)",
    (18, 18): "Core Evening Peak (6 PM)",
    (19, 19): "Late Evening Peak (7 PM)",
    (22, 23): "Night",
}
TRAFFIC_LEVELS = {
    50: "Very High Traffic",
    20: "High Traffic",
    10: "Medium Traffic",
    5: "Low Traffic",
}

# Monthly sums of per-minute rows. Bikes and stations are counted once for each minute they appear in.
MONTHLY_AGGREGATES = {
    "total_trips": "sum(hourly_trips)",
    "total_bikes_used": "sum(unique_bikes_used)",
    "total_start_stations_used": "sum(unique_start_stations)",
    "total_end_stations_used": "sum(unique_end_stations)",
    "peak_trips": f"sum(IF({IS_PEAK}, hourly_trips, 0))",
    "off_peak_trips": f"sum(IF({IS_OFF_PEAK}, hourly_trips, 0))",
    **{f"total_{bucket}": f"sum({bucket})" for bucket in RIDE_LENGTH_CONDITIONS},
}
_MONTHLY_INTERMEDIATE_AGGREGATES = {
    "minutes": "count(*)",
    "summed_seconds_x100": "sum(seconds_x100)",
    "summed_age_x100": "sum(age_x100)",
    "day_bits": "bit_or(shiftleft(1L, trip_day))",
    "hour_bits": "bit_or(shiftleft(1L, hour_of_day))",
}


def _count_distinct_via_set(ids: str) -> Column:
    return expr(f"BIGINT(size(collect_set({ids})))")


def _aggregate_minute_totals(facts: DataFrame, by_sets: bool = True) -> DataFrame:
    # Each set holds only one minute's ids. Three distinct counts would expand every trip to four rows.
    count_unique = _count_distinct_via_set if by_sets else count_distinct
    # Compute the variance from integer sums so that the result does not depend on row order.
    age_variance = """try_divide(
        greatest(DOUBLE(count(*)) * sum(age * age) - DOUBLE(sum(age)) * sum(age), 0),
        DOUBLE(count(*)) * (count(*) - 1))"""
    return (
        facts.withColumn("gender", expr("IF(gender IN (1, 2), gender, 0)"))
        .groupBy(*RIDER_MINUTE_KEYS)
        .agg(
            count("*").alias("hourly_trips"),
            count_unique("bikeid").alias("unique_bikes_used"),
            count_unique("start_station_id").alias("unique_start_stations"),
            count_unique("end_station_id").alias("unique_end_stations"),
            F.min("duration_seconds").alias("hourly_min_duration"),
            F.max("duration_seconds").alias("hourly_max_duration"),
            ratio_in_hundredths("sum(duration_seconds)", "count(*)").alias(
                "seconds_x100"
            ),
            ratio_in_hundredths("sum(age)", "count(*)").alias("age_x100"),
            expr(f"round(sqrt({age_variance}), 2) AS age_std_dev"),
            *(
                expr(f"count_if({condition}) AS {bucket}")
                for bucket, condition in RIDE_LENGTH_CONDITIONS.items()
            ),
        )
    )


def _with_monthly_rates(totals: DataFrame) -> DataFrame:
    """Add derived monthly metrics. Averages are unweighted means of the rounded per-minute averages."""
    return totals.withColumns(
        {
            "season": periods.season("trip_month"),
            "overall_avg_duration": ratio("summed_seconds_x100", "100 * minutes"),
            "overall_avg_age": ratio("summed_age_x100", "100 * minutes"),
            "pct_peak_trips": percent("peak_trips", "total_trips"),
            "active_days": expr("BIGINT(bit_count(day_bits))"),
            "active_hours": expr("BIGINT(bit_count(hour_bits))"),
        }
    ).drop(*_MONTHLY_INTERMEDIATE_AGGREGATES)


def _build_minute_columns(as_of: date) -> dict[str, Column]:
    return {
        "hourly_avg_duration": ratio("seconds_x100", "100"),
        "hourly_avg_age": ratio("age_x100", "100"),
        "pct_of_user_total": percent("hourly_trips", "total_trips", decimals=4),
        "trips_per_bike_per_hour": ratio("hourly_trips", "unique_bikes_used"),
        "usage_pattern": expr(
            f"""concat(IF(hourly_trips > usual_trips, 'High ', 'Normal '),
                       IF({IS_PEAK}, 'Peak Usage', 'Off-Peak Usage'))"""
        ),
        "traffic_intensity": label_by_threshold(
            "hourly_trips", ">", TRAFFIC_LEVELS, "Minimal Traffic"
        ),
        "peak_period_detail": label_by_hour(
            "hour_of_day", PEAK_DETAIL_LABELS, "Regular Off-Peak"
        ),
        "day_segment": periods.day_segment("hour_of_day"),
        "day_type": periods.day_type(
            is_weekend("make_date(trip_year, trip_month, trip_day)")
        ),
        "data_recency": periods.month_recency("trip_year", "trip_month", as_of),
        "gender_text": gender_label("gender"),
    }


def compute_rider_kpis(
    facts: DataFrame, as_of: date, by_sets: bool = True
) -> DataFrame:
    """Compute KPIs per rider type, gender and minute, with monthly and hour-of-day comparisons.

    The ``hourly_`` columns are at minute grain. Both windows run over minutes rather than trips, so
    the calendar bounds their partition size. ``by_sets`` counts distinct bikes and stations with
    ``collect_set``; disabling it saves memory if only one of the three ``unique_`` columns is used.
    """
    month_window = Window.partitionBy(*RIDER_MONTH_KEYS)
    hour_window = Window.partitionBy("usertype", "hour_of_day")
    monthly_aggs = MONTHLY_AGGREGATES | _MONTHLY_INTERMEDIATE_AGGREGATES
    return (
        _aggregate_minute_totals(facts, by_sets)
        .withColumn("usual_trips", avg("hourly_trips").over(hour_window))
        .withColumns(
            {
                name: expr(agg_sql).over(month_window)
                for name, agg_sql in monthly_aggs.items()
            }
        )
        .transform(_with_monthly_rates)
        .withColumns(_build_minute_columns(as_of))
        .drop("seconds_x100", "age_x100", "usual_trips")
    )


def compute_monthly_rider_kpis(facts: DataFrame) -> DataFrame:
    """Compute the monthly columns of :func:`compute_rider_kpis` per rider type, gender and month."""
    monthly_aggs = MONTHLY_AGGREGATES | _MONTHLY_INTERMEDIATE_AGGREGATES
    return (
        _aggregate_minute_totals(facts)
        .groupBy(*RIDER_MONTH_KEYS)
        .agg(*(expr(f"{agg_sql} AS {name}") for name, agg_sql in monthly_aggs.items()))
        .transform(_with_monthly_rates)
    )


def trips_by_time_of_day(trips: DataFrame) -> DataFrame:
    """Count trips per rider type and day segment, with each type's total trips and mean duration."""
    usertype_window = Window.partitionBy("usertype")
    return (
        trips.groupBy(
            "usertype", periods.day_segment("hour(starttime)").alias("time_of_day")
        )
        .agg(
            count("*").alias("trips_by_time_of_day"),
            F.sum("duration_seconds").alias("seconds"),
        )
        .withColumn("total_trips", F.sum("trips_by_time_of_day").over(usertype_window))
        .withColumn(
            "avg_trip_duration_sec",
            F.sum("seconds").over(usertype_window) / col("total_trips"),
        )
        .drop("seconds")
    )


def build_ridership_cube(facts: DataFrame) -> DataFrame:
    """Build a cube of exact totals by year, rider type, gender and day type. Rollups are labeled ``All``."""
    facts = facts.withColumn("trip_year", col("trip_year").cast("string"))
    # The cube expands every row sixteen times, so pre-aggregate trips by station first.
    trip_metrics = (
        facts.groupBy(*CUBE_DIMENSIONS, "start_station_id")
        .agg(count("*").alias("trips"), F.sum("duration_seconds").alias("seconds"))
        .cube(*CUBE_DIMENSIONS)
        .agg(
            expr("sum(trips) AS trip_count"),
            expr("sum(seconds) / sum(trips) AS avg_duration_seconds"),
            count_distinct("start_station_id").alias("unique_start_stations"),
        )
    )
    # Bike cardinality is too high for that approach. Partition by bike so that its few cube cells
    # are expanded and deduplicated within one task, and only the counts are shuffled afterwards.
    bike_cells = (
        facts.select(*CUBE_DIMENSIONS, "bikeid").distinct().repartition("bikeid")
    )
    for dimension in CUBE_DIMENSIONS:
        bike_cells = bike_cells.withColumn(
            dimension, expr(f"explode(array({dimension}, 'All'))")
        )
    bike_counts = (
        bike_cells.distinct()
        .groupBy(*CUBE_DIMENSIONS)
        .agg(count("bikeid").alias("unique_bikes"))
    )
    measures = (
        "trip_count",
        "avg_duration_seconds",
        "unique_bikes",
        "unique_start_stations",
    )
    totals = trip_metrics.fillna("All").join(bike_counts, list(CUBE_DIMENSIONS))
    return totals.select(*CUBE_DIMENSIONS, *measures)
