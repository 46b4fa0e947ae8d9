"""Route KPIs. A route is an ordered pair of distinct stations with at least one trip."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    greatest,
    least,
    lit,
    localtimestamp,
    rank,
    year,
)

from spokehouse.functions import periods
from spokehouse.functions.clock import days_before
from spokehouse.functions.ratios import percent, rounded_ratio
from spokehouse.functions.rules import case_when, label_by_threshold
from spokehouse.operators.facts import (
    ROUTE_KEYS,
    filter_one_way_trips,
    route_id,
    deduplicate_by_row_key,
)
from spokehouse.operators.ranking import with_percentiles, with_ranks
from spokehouse.operators.sequences import count_preceding, scan_by_key
from spokehouse.operators.stations import get_current_stations
from spokehouse.sources.workspace import checkpoint, materialize

HOUR_RANGE_TEMPLATE = "hour_of_day BETWEEN {} AND {}"
# Each segment is (count column, percentage column, SQL condition).
TRIP_SEGMENTS = [
    (
        "morning_peak_trips",
        "pct_morning_peak",
        HOUR_RANGE_TEMPLATE.format(*periods.MORNING_PEAK),
    ),
    (
        "evening_peak_trips",
        "pct_evening_peak",
        HOUR_RANGE_TEMPLATE.format(*periods.EVENING_PEAK),
    ),
    ("weekend_trips", "pct_weekend", "is_weekend"),
    ("subscriber_trips", "pct_subscriber", "usertype = 'Subscriber'"),
    ("customer_trips", "pct_customer", "usertype = 'Customer'"),
    ("male_riders", "pct_male", "gender = 1"),
    ("female_riders", "pct_female", "gender = 2"),
]

# Published labels, keyed by lower bound: trips (exclusive) for volume and significance, active months (inclusive) for maturity.
VOLUME_TIERS = {
    1000: "Super Route (>1000)",
    500: "Major Route (500-1000)",
    100: "Medium Route (100-500)",
    50: "Minor Route (50-100)",
    10: "Small Route (10-50)",
}
SIGNIFICANCE_LEVELS = {
    1000: "Strategic Network Route",
    500: "Important Corridor",
    100: "Key Connection",
    50: "Local Route",
}
MATURITY_LEVELS = {
    12: "Established (>1 year)",
    6: "Established (6+ months)",
    3: "Growing (3-6 months)",
}
ROUTE_PROFILE_RULES = [
    ("trip_count > 100 AND pct_subscriber > 70", "Commuters Route"),
    ("trip_count > 50 AND pct_customer > 60", "Tourist/Leisure Route"),
    ("pct_weekend > 60", "Weekend Route"),
    ("greatest(pct_morning_peak, pct_evening_peak) > 40", "Commute Corridor"),
]
HEALTH_STATUS_RULES = [
    ("idle_days > 180", "Dormant (>6 months)"),
    ("idle_days > 90", "Declining (3-6 months)"),
    ("trip_count < 10 AND active_months >= 3", "Low Volume"),
    ("trip_count >= 50 AND idle_days <= 7", "High Performing"),
]
RECOMMENDATION_RULES = [
    ("pct_morning_peak > 60", "Increase morning bike availability"),
    ("pct_evening_peak > 60", "Increase evening bike availability"),
    ("unique_bikes_used < 5 AND trip_count > 100", "Consider adding more bikes"),
    ("idle_days > 90", "Review route viability"),
]

# Efficiency score, scaled by 10,000. Points: 0.0005 per trip, 2 per active month, 0.5 per bike,
# 20 for a trip within the last 30 days, and 10 if over 70% of trips are by subscribers.
EFFICIENCY_SCORE_SQL = """5 * trip_count + 20000 * active_months + 5000 * unique_bikes_used
                + IF(idle_days <= 30, 200000, 0) + IF(pct_subscriber > 70, 100000, 0)"""

VIEW_COLUMNS = (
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
    "route_volume_tier",
    "route_maturity",
    "route_profile",
    *(count_col for count_col, _, _ in TRIP_SEGMENTS),
    *(pct_col for _, pct_col, _ in TRIP_SEGMENTS),
    "active_years",
    "active_months",
    "first_trip_date",
    "last_trip_date",
    "route_health_status",
    "network_significance",
    "operational_recommendation",
    "route_efficiency_score",
    "analysis_timestamp",
)

MIN_TRIPS_FOR_OUTLIER_DETECTION = 20
OUTLIER_MAD_THRESHOLD = 5
MIN_MAD_SECONDS = 30


def _aggregate_route_totals(facts: DataFrame) -> DataFrame:
    return (
        filter_one_way_trips(facts)
        .groupBy(*ROUTE_KEYS)
        .agg(
            count("*").alias("trip_count"),
            *(
                expr(f"count_if({condition}) AS {count_col}")
                for count_col, _, condition in TRIP_SEGMENTS
            ),
            count_distinct("bikeid").alias("unique_bikes_used"),
            count_distinct("trip_year").alias("active_years"),
            expr(
                "BIGINT(bit_count(bit_or(shiftleft(1, trip_month)))) AS active_months"
            ),
            F.min("starttime").alias("first_trip_date"),
            F.max("starttime").alias("last_trip_date"),
        )
    )


def _with_station_names(routes: DataFrame, station_dim: DataFrame) -> DataFrame:
    stations = get_current_stations(station_dim)
    for side in ("start", "end"):
        station_lookup = stations.selectExpr(
            f"station_id AS {side}_station_id",
            f"station_name AS {side}_station_name",
            f"performance_tier AS {side}_station_tier",
        )
        routes = routes.join(station_lookup, f"{side}_station_id", "left")
    return routes


def _rank_within_station(station_col: str) -> Column:
    """Rank a station's routes by trip count. Each partition has at most one row per other station."""
    return (
        rank()
        .over(Window.partitionBy(station_col).orderBy(desc("trip_count")))
        .cast("long")
    )


def _build_label_columns() -> dict[str, Column]:
    return {
        "route_volume_tier": label_by_threshold(
            "trip_count", ">", VOLUME_TIERS, "Niche Route (<10)"
        ),
        "network_significance": label_by_threshold(
            "trip_count", ">", SIGNIFICANCE_LEVELS, "Minor Connection"
        ),
        "route_maturity": label_by_threshold(
            "active_months", ">=", MATURITY_LEVELS, "Emerging (<3 months)"
        ),
        "route_profile": case_when(ROUTE_PROFILE_RULES, "General Purpose Route"),
        "route_health_status": case_when(HEALTH_STATUS_RULES, "Stable"),
        "operational_recommendation": case_when(
            RECOMMENDATION_RULES, "No action needed"
        ),
        "route_efficiency_score": rounded_ratio(EFFICIENCY_SCORE_SQL, "10000"),
    }


def compute_route_metrics(facts: DataFrame, as_of: date) -> DataFrame:
    """Return one row per route with its volume, rider mix and health status on ``as_of``."""
    percentages = {
        pct_col: percent(count_col, "trip_count")
        for count_col, pct_col, _ in TRIP_SEGMENTS
    }
    return (
        _aggregate_route_totals(facts)
        .withColumns({**percentages, "idle_days": days_before(as_of, "last_trip_date")})
        .withColumns(_build_label_columns())
    )


def compute_route_kpis(
    facts: DataFrame, station_dim: DataFrame, as_of: date
) -> DataFrame:
    """Enrich :func:`compute_route_metrics` with ranks and both stations' current names and tiers."""
    ranked = with_ranks(
        compute_route_metrics(facts, as_of), {"overall_rank": "trip_count"}
    ).withColumns(
        {
            "rank_from_start_station": _rank_within_station("start_station_id"),
            "rank_to_end_station": _rank_within_station("end_station_id"),
        }
    )
    return (
        _with_station_names(ranked, station_dim)
        .withColumns({"route_id": route_id(), "analysis_timestamp": localtimestamp()})
        .select(*VIEW_COLUMNS)
    )


def with_line_position(routes: DataFrame) -> DataFrame:
    """Prepend ``line_position``, a 1-based row number by most trips, then latest trip, then station ids."""
    routes_with_sort_keys = checkpoint(
        routes.selectExpr(
            "*",
            "0 AS listing",
            "-trip_count AS quietness",
            "TIMESTAMP_NTZ '1970-01-01' - last_trip_date AS staleness",
        )
    )
    sort_keys = ["quietness", "staleness", *ROUTE_KEYS]
    numbered_routes = scan_by_key(
        routes_with_sort_keys,
        ["listing"],
        sort_keys,
        {"ahead": count_preceding(lit(True))},
    )
    return numbered_routes.selectExpr("ahead + 1 AS line_position", *routes.columns)


def get_top_routes_per_year(trips: DataFrame, top_n: int) -> DataFrame:
    """Return each year's ``top_n`` routes by trip count, including ties."""
    rank_window = Window.partitionBy("trip_year").orderBy(desc("trip_count"))
    # Spark applies the rank limit in each task before the shuffle, so no task receives a full year's routes.
    return (
        filter_one_way_trips(trips)
        .groupBy(year("starttime").alias("trip_year"), *ROUTE_KEYS)
        .agg(count("*").alias("trip_count"))
        .withColumn("route_rank", rank().over(rank_window))
        .filter(col("route_rank") <= top_n)
        .withColumn("route_rank", col("route_rank").cast("long"))
    )


def build_duration_histogram(trips: DataFrame) -> DataFrame:
    """Return the trip ``count`` per route and duration. Even the busiest route has under 14,400 rows."""
    return filter_one_way_trips(trips).groupBy(*ROUTE_KEYS, "duration_seconds").count()


def compute_duration_stats(trips: DataFrame) -> DataFrame:
    """Compute each route's mean, median and p90 duration, plus the reverse route's count and mean."""
    percentiles = {"median_seconds": 50, "p90_seconds": 90}
    station_pair_window = Window.partitionBy(least(*ROUTE_KEYS), greatest(*ROUTE_KEYS))
    return (
        with_percentiles(
            build_duration_histogram(trips), ROUTE_KEYS, "duration_seconds", percentiles
        )
        .groupBy(*ROUTE_KEYS, *percentiles)
        .agg(
            expr("sum(count) AS trip_count"),
            expr("sum(count * duration_seconds) AS seconds"),
        )
        .withColumns(
            {
                "return_trip_count": F.sum("trip_count").over(station_pair_window)
                - col("trip_count"),
                "return_seconds": F.sum("seconds").over(station_pair_window)
                - col("seconds"),
            }
        )
        .selectExpr(
            *ROUTE_KEYS,
            "trip_count",
            "seconds / trip_count AS avg_duration_sec",
            *percentiles,
            "return_trip_count",
            "try_divide(return_seconds, return_trip_count) AS return_avg_duration_sec",
            "trip_count - return_trip_count AS imbalance",
        )
    )


def find_duration_outliers(trips: DataFrame) -> DataFrame:
    """Return trips more than five median absolute deviations (MAD) from their route's median duration.

    Routes with too few trips are skipped, and a minimum MAD applies to routes whose durations
    barely vary. Duplicate rows count once.
    """
    distinct_trips = deduplicate_by_row_key(trips, *ROUTE_KEYS, "duration_seconds")
    deviations = (
        with_percentiles(
            build_duration_histogram(distinct_trips),
            ROUTE_KEYS,
            "duration_seconds",
            {"median_seconds": 50},
        )
        .withColumn("trip_count", F.sum("count").over(Window.partitionBy(*ROUTE_KEYS)))
        .filter(col("trip_count") >= MIN_TRIPS_FOR_OUTLIER_DETECTION)
        .withColumn("deviation", expr("abs(duration_seconds - median_seconds)"))
    )
    outlier_durations = materialize(
        with_percentiles(deviations, ROUTE_KEYS, "deviation", {"mad_seconds": 50})
        .filter(
            f"deviation > {OUTLIER_MAD_THRESHOLD} * greatest(mad_seconds, {MIN_MAD_SECONDS})"
        )
        .select(*ROUTE_KEYS, "duration_seconds", "median_seconds", "mad_seconds")
    )
    outliers = trips.join(outlier_durations, [*ROUTE_KEYS, "duration_seconds"])
    return deduplicate_by_row_key(outliers, *outlier_durations.columns).withColumn(
        "direction", expr("IF(duration_seconds > median_seconds, 'slow', 'fast')")
    )
