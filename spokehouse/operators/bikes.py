"""Fleet KPIs: per-bike usage and monthly fleet turnover."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    expr,
    lag,
    to_date,
)

from spokehouse.functions.clock import days_before, month_name, month_start
from spokehouse.functions.ratios import (
    ratio_in_hundredths,
    percent,
    ratio,
    rounded_ratio,
)
from spokehouse.functions.rules import case_when, label_by_threshold
from spokehouse.operators.facts import PLACEHOLDER_BIKE_ID
from spokehouse.operators.ranking import with_ranks
from spokehouse.sources.workspace import checkpoint

# Published labels. The three mappings are keyed by minimum trips, minimum active months and maximum idle days.
PERFORMANCE_TIERS = {
    2001: "High Performance",
    1000: "Medium Performance",
    500: "Low Performance",
}
USAGE_PATTERNS = {6: "Year-round Usage", 3: "Seasonal Usage"}
ACTIVITY_STATUSES = {
    7: "Active Recently",
    30: "Active This Month",
    90: "Active Last Quarter",
}
MAINTENANCE_FLAG_RULES = [
    ("idle_days > 90", "INACTIVE (>90 days)"),
    ("idle_days > 30", "Inactive > 30 days"),
    ("total_trips > 100 AND total_trips < 500", "Underperforming"),
    ("utilization_percentage < 5", "Low Utilization"),
]
BIKE_PROFILE_RULES = [
    ("total_trips > 1000 AND avg_trips_per_day > 5", "Top Performer"),
    (
        "total_trips >= 500 AND total_trips <= 1000 AND avg_trips_per_day > 3",
        "Reliable Workhorse",
    ),
    ("total_trips < 100 AND operational_days > 180", "Occasional Use"),
]

# Efficiency score, scaled by 10,000. The unscaled weights are 0.0005 per trip, 2 per active month,
# 0.3 per percentage point of utilization, and 20 for a ride within the last 30 days.
EFFICIENCY_SCORE_SQL = """5 * total_trips + 20000 * active_months + 30 * utilization_x100
                + IF(idle_days <= 30, 200000, 0)"""

VIEW_COLUMNS = (
    "bikeid",
    "total_trips",
    "total_hours_in_use",
    "avg_trips_per_day",
    "avg_hours_per_day",
    "avg_trip_duration_minutes",
    "performance_tier",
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
    "idle_days",
    "recent_month_name",
    "first_activity_month",
    "last_activity_month",
    "maintenance_flag",
    "bike_profile",
    "usage_pattern",
    "current_status",
    "efficiency_score",
    "rank_by_trips",
    "rank_by_hours",
    "rank_by_daily_usage",
)


def aggregate_daily_usage(trips: DataFrame) -> DataFrame:
    """Aggregate trips per bike and day. A trip that spans midnight counts toward its start date."""
    return (
        trips.filter("bikeid IS NOT NULL")
        .groupBy("bikeid", to_date("starttime").alias("trip_date"))
        .agg(
            count("*").alias("trips_per_day"),
            F.sum("duration_seconds").alias("total_seconds"),
            expr("count_if(usertype = 'Subscriber') AS subscriber_trips"),
            expr("count_if(usertype = 'Customer') AS customer_trips"),
            count_distinct("start_station_id").alias("unique_start_stations"),
            count_distinct("end_station_id").alias("unique_end_stations"),
            F.min("starttime").alias("first_trip_time"),
            F.max("starttime").alias("last_trip_time"),
        )
        .selectExpr(
            "*",
            "total_seconds / 3600 AS total_hours_per_day",
            "total_seconds / trips_per_day AS avg_duration_seconds",
        )
    )


def _aggregate_lifetime_totals(daily_usage: DataFrame) -> DataFrame:
    # Sum the daily means as integer picoseconds, because a floating-point sum would depend on
    # row order. Taking each day's ceiling keeps an exact half from being rounded down.
    daily_mean = """DECIMAL(total_seconds DIV trips_per_day) * 1000000000000
        + ceil(total_seconds % trips_per_day * 1e12 / trips_per_day)"""
    return daily_usage.groupBy("bikeid").agg(
        F.sum("trips_per_day").alias("total_trips"),
        F.sum("total_seconds").alias("total_seconds"),
        expr(f"sum({daily_mean}) / 1000000000000 AS summed_daily_means"),
        count("*").alias("active_days"),
        count_distinct(month_start("trip_date")).alias("active_months"),
        F.sum("subscriber_trips").alias("total_subscriber_trips"),
        F.sum("customer_trips").alias("total_customer_trips"),
        F.max("unique_start_stations").alias("max_daily_stations_used"),
        F.sum("unique_start_stations").alias("summed_daily_stations"),
        F.min("trip_date").alias("first_activity_date"),
        F.max("trip_date").alias("last_activity_date"),
    )


def _build_rate_columns() -> dict[str, Column]:
    return {
        "total_hours_in_use": ratio("hours_x100", "100"),
        "avg_trips_per_day": ratio("daily_trips_x100", "100"),
        "trips_per_active_day": ratio("daily_trips_x100", "100"),
        "avg_hours_per_day": ratio("total_seconds", "3600 * active_days"),
        "avg_trip_duration_minutes": ratio("trip_seconds_x100", "6000"),
        "utilization_percentage": ratio("utilization_x100", "100"),
        "overall_pct_subscriber": percent("total_subscriber_trips", "total_trips"),
        "avg_daily_stations_used": ratio("summed_daily_stations", "active_days"),
        "efficiency_score": rounded_ratio(EFFICIENCY_SCORE_SQL, "10000"),
    }


def _build_label_columns() -> dict[str, Column]:
    return {
        "performance_tier": label_by_threshold(
            "total_trips", ">=", PERFORMANCE_TIERS, "Underutilized"
        ),
        "usage_pattern": label_by_threshold(
            "active_months", ">=", USAGE_PATTERNS, "Limited Usage"
        ),
        "current_status": label_by_threshold(
            "idle_days", "<=", ACTIVITY_STATUSES, "Inactive"
        ),
        "maintenance_flag": case_when(MAINTENANCE_FLAG_RULES, "Normal Operation"),
        "bike_profile": case_when(BIKE_PROFILE_RULES, "Standard Bike"),
        "first_activity_month": month_name("month(first_activity_date)"),
        "last_activity_month": month_name("month(last_activity_date)"),
        "recent_month_name": month_name("month(last_activity_date)"),
    }


def compute_bike_kpis(trips: DataFrame, as_of: date) -> DataFrame:
    """Return one row per bike with its usage metrics, status on ``as_of`` and fleet-wide ranks.

    Utilization, efficiency score and ranks are derived from the published values, rounded to two decimals.
    The ``_x100`` columns hold those values as integers scaled by 100.
    """
    bikes = _aggregate_lifetime_totals(aggregate_daily_usage(trips)).withColumns(
        {
            "hours_x100": ratio_in_hundredths("total_seconds", "3600"),
            "daily_trips_x100": ratio_in_hundredths("total_trips", "active_days"),
            "trip_seconds_x100": ratio_in_hundredths(
                "summed_daily_means", "active_days"
            ),
            "operational_days": datediff("last_activity_date", "first_activity_date"),
            "idle_days": days_before(as_of, "last_activity_date"),
        }
    )
    rank_columns = {
        "rank_by_trips": "total_trips",
        "rank_by_hours": "hours_x100",
        "rank_by_daily_usage": "daily_trips_x100",
    }
    return (
        with_ranks(bikes, rank_columns)
        .withColumn(
            "utilization_x100",
            ratio_in_hundredths("hours_x100", "24 * operational_days"),
        )
        .withColumns(_build_rate_columns())
        .withColumns(_build_label_columns())
        .select(*VIEW_COLUMNS)
    )


def compute_monthly_turnover(trips: DataFrame) -> DataFrame:
    """Count new, continuing, returning and lapsed bikes per calendar month, including months without trips."""
    last_active_month = lag("month_start").over(
        Window.partitionBy("bikeid").orderBy("month_start")
    )
    monthly_counts = checkpoint(
        trips.filter(col("bikeid") != PLACEHOLDER_BIKE_ID)
        .select("bikeid", month_start("starttime").alias("month_start"))
        .distinct()
        .withColumn("last_active", last_active_month)
        .groupBy("month_start")
        .agg(
            count("*").alias("active_bikes"),
            expr("count_if(last_active IS NULL) AS new_bikes"),
            expr(
                "count_if(add_months(last_active, 1) = month_start) AS continuing_bikes"
            ),
            expr(
                "count_if(add_months(last_active, 1) < month_start) AS returning_bikes"
            ),
        )
    )
    calendar = monthly_counts.selectExpr(
        "min(month_start) AS first_month",
        "INT(months_between(max(month_start), min(month_start))) AS span",
    ).selectExpr(
        "explode(transform(sequence(0, span), n -> add_months(first_month, n))) AS month_start"
    )
    previous_month_counts = monthly_counts.selectExpr(
        "add_months(month_start, 1) AS month_start", "active_bikes AS active_before"
    )
    return (
        calendar.join(monthly_counts, "month_start", "left")
        .join(previous_month_counts, "month_start", "left")
        .fillna(0)
        .withColumn("lapsed_bikes", expr("active_before - continuing_bikes"))
        .drop("active_before")
    )
