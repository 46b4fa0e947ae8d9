"""Hourly, daily and grid-based bike flow metrics for stations and the city."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, to_date, unix_date, zeroifnull

from spokehouse.functions import periods
from spokehouse.functions.clock import truncate_to_hour, is_weekend, month_name
from spokehouse.functions.geo import in_service_area
from spokehouse.functions.rules import label_by_hour, label_by_threshold
from spokehouse.operators.facts import IS_VALID_DURATION, with_duration
from spokehouse.operators.stations import get_current_stations

STATION_HOUR_KEYS = ("station_id", "activity_hour_ts")

# Published labels, keyed by exclusive lower bound in departures and by hour range, respectively.
ACTIVITY_LEVELS = {20: "High Activity", 10: "Medium Activity", 5: "Low Activity"}
RUSH_HOURS = {
    periods.MORNING_PEAK: "Morning Peak",
    periods.EVENING_PEAK: "Evening Peak",
}

MIN_SPIKE_DEPARTURES = 10
SPIKE_FACTOR = 3
SPIKE_BASELINE_WEEKS = 4
# Exactly 52 weeks, so that each day is compared with the same weekday.
YEAR_OVER_YEAR_LAG_DAYS = 364
CELLS_PER_DEGREE = 128


def with_activity_level(hourly_counts: DataFrame) -> DataFrame:
    """Add customer departures and the activity level. Unknown rider types count as customers."""
    return hourly_counts.withColumns(
        {
            "customer_departures": expr("departures - subscriber_departures"),
            "activity_level": label_by_threshold(
                "departures", ">", ACTIVITY_LEVELS, "Very Low Activity"
            ),
        }
    )


def hourly_departures(trips: DataFrame) -> DataFrame:
    """Count total and subscriber departures per station and hour."""
    return trips.groupBy(
        expr("start_station_id AS station_id"),
        truncate_to_hour("starttime").alias("activity_hour_ts"),
    ).agg(
        count("*").alias("departures"),
        expr("count_if(usertype = 'Subscriber') AS subscriber_departures"),
    )


def compute_hourly_kpis(trips: DataFrame, station_dim: DataFrame) -> DataFrame:
    """Enrich :func:`hourly_departures` with labels and the station's current name and tier."""
    stations = get_current_stations(station_dim).withColumnRenamed(
        "station_id", "known_id"
    )
    return (
        with_activity_level(hourly_departures(trips))
        .join(stations, expr("trim(station_id) = known_id"), "left")
        .selectExpr(
            "station_id",
            "station_name",
            "performance_tier",
            "activity_hour_ts",
            "year(activity_hour_ts) AS year",
            "month(activity_hour_ts) AS month",
            "day(activity_hour_ts) AS day",
            "hour(activity_hour_ts) AS hour_of_day",
            "departures",
            "subscriber_departures",
            "customer_departures",
            "activity_level",
        )
        .withColumns(
            {
                "peak_period": label_by_hour("hour_of_day", RUSH_HOURS, "Off-Peak"),
                "day_type": periods.day_type(is_weekend("activity_hour_ts")),
                "month_name": month_name("month"),
            }
        )
    )


def station_events(trips: DataFrame) -> DataFrame:
    """Unpivot each trip into a departure (outflow ``change`` of 1) and an arrival (-1)."""
    return trips.selectExpr(
        """stack(2, start_station_id, starttime, 1, end_station_id, stoptime, -1)
           AS (station_id, instant, change)"""
    )


def compute_hourly_net_flow(trips: DataFrame) -> DataFrame:
    """Return departures, arrivals and net flow per station and hour. Positive means net outflow."""
    return (
        station_events(trips)
        .groupBy("station_id", truncate_to_hour("instant").alias("activity_hour_ts"))
        .agg(
            expr("count_if(change > 0) AS departures"),
            expr("count_if(change < 0) AS arrivals"),
        )
        .withColumn("net_flow", expr("departures - arrivals"))
    )


def compute_daily_running_totals(
    events: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Summarise the running total of ``change``, ordered by ``instant`` and reset to 0 each day.

    Returns, per key and ``activity_date``, the total after any events at midnight (``opening``),
    the final total (``closing``), the ``lowest`` and ``highest`` totals after any event, and when
    the maximum was first reached (``highest_at``). Simultaneous events are applied together.
    Totals are computed within each hour and then offset by the preceding hours, so no single task
    has to process a full day of a hot key.
    """
    day_keys = [*keys, "activity_date"]
    hour_window = Window.partitionBy(*day_keys, "hour").orderBy("instant")
    day_window = Window.partitionBy(*day_keys).orderBy("hour")
    hourly_totals = (
        events.groupBy(*keys, "instant")
        .agg(F.sum("change").alias("change"))
        .selectExpr("*", "DATE(instant) AS activity_date", "hour(instant) AS hour")
        .withColumn("level", F.sum("change").over(hour_window))
        .groupBy(*day_keys, "hour")
        .agg(
            expr("sum(change) AS change"),
            expr(
                "sum(IF(instant = CAST(activity_date AS TIMESTAMP_NTZ), change, 0)) AS opening"
            ),
            expr("min(level) AS lowest"),
            expr("max(level) AS highest"),
            expr("min(struct(-level, instant)).instant AS highest_at"),
        )
    )
    return (
        hourly_totals.withColumn(
            "base", F.sum("change").over(day_window) - col("change")
        )
        .groupBy(*day_keys)
        .agg(
            expr("sum(opening) AS opening"),
            expr("sum(change) AS closing"),
            expr("min(base + lowest) AS lowest"),
            expr("max(base + highest) AS highest"),
            expr("min(struct(-(base + highest), highest_at)).highest_at AS highest_at"),
        )
    )


def compute_rebalancing_need(trips: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the bikes and free docks each station needs at midnight to avoid rebalancing that day."""
    return (
        compute_daily_running_totals(station_events(trips), ["station_id"])
        .selectExpr(
            "station_id",
            "activity_date",
            "greatest(highest, 0) AS bikes_needed",
            "greatest(-lowest, 0) AS docks_needed",
            "closing AS net_flow",
        )
        .join(registry.select("station_id", "capacity"), "station_id", "left")
        .withColumn("needs_truck", expr("bikes_needed + docks_needed > capacity"))
    )


def compute_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent trips and when it was first reached."""
    # Trips last less than a day, so an overnight trip needs just one extra start event at midnight.
    events = trips.selectExpr("""stack(3, starttime, 1, stoptime, -1,
                 IF(DATE(stoptime) > DATE(starttime), CAST(DATE(stoptime) AS TIMESTAMP_NTZ), NULL), 1)
           AS (instant, change)""").filter("instant IS NOT NULL")
    return (
        compute_daily_running_totals(events)
        .filter("highest > 0")
        .selectExpr(
            "activity_date",
            "highest AS peak_trips",
            "highest_at AS peak_at",
            "opening AS trips_at_midnight",
        )
    )


def count_daily_departures(trips: DataFrame) -> DataFrame:
    """Count departures per station and day. Days without departures are omitted."""
    return trips.groupBy(
        expr("start_station_id AS station_id"),
        to_date("starttime").alias("activity_date"),
    ).agg(count("*").alias("departures"))


def compute_daily_trends(trips: DataFrame) -> DataFrame:
    """Extend :func:`count_daily_departures` with rolling totals, prior-year counts and spike flags."""
    station_window = Window.partitionBy("station_id").orderBy("day_number")

    def sum_departures(start_offset: int, end_offset: int) -> Column:
        return zeroifnull(
            F.sum("departures").over(
                station_window.rangeBetween(start_offset, end_offset)
            )
        )

    baseline_weeks = range(1, SPIKE_BASELINE_WEEKS + 1)
    return (
        count_daily_departures(trips)
        .withColumn("day_number", unix_date("activity_date"))
        .withColumns(
            {
                "departures_7d": sum_departures(-6, 0),
                "departures_28d": sum_departures(-27, 0),
                "year_ago": sum_departures(
                    -YEAR_OVER_YEAR_LAG_DAYS, -YEAR_OVER_YEAR_LAG_DAYS
                ),
                "same_weekdays": sum(
                    sum_departures(-7 * week, -7 * week) for week in baseline_weeks
                ),
                "days_known": col("day_number")
                - F.min("day_number").over(station_window),
            }
        )
        .selectExpr(
            "station_id",
            "activity_date",
            "departures",
            "departures_7d",
            "departures_28d",
            f"IF(days_known >= {YEAR_OVER_YEAR_LAG_DAYS}, year_ago, NULL) AS departures_year_ago",
            f"""days_known >= {7 * len(baseline_weeks)} AND departures >= {MIN_SPIKE_DEPARTURES}
                AND {len(baseline_weeks)} * departures > {SPIKE_FACTOR} * same_weekdays AS is_spike""",
        )
    )


def aggregate_grid_flows(
    records: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Aggregate trips by origin and destination grid cell, including dockless trips."""
    origin_window = Window.partitionBy("start_row", "start_col")
    cell_columns = (
        expr(
            f"INT(floor({endpoint}_{coordinate} * {cells_per_degree})) AS {endpoint}_{axis}"
        )
        for endpoint in ("start", "end")
        for coordinate, axis in (("latitude", "row"), ("longitude", "col"))
    )
    return (
        with_duration(records)
        .filter(IS_VALID_DURATION)
        .filter(in_service_area("start_latitude", "start_longitude"))
        .filter(in_service_area("end_latitude", "end_longitude"))
        .groupBy(*cell_columns)
        .agg(
            count("*").alias("trip_count"),
            expr(
                "count_if(start_station_id IS NULL OR end_station_id IS NULL) AS dockless_trips"
            ),
            avg("duration_seconds").alias("avg_duration_seconds"),
        )
        .withColumn(
            "pct_of_origin",
            100 * col("trip_count") / F.sum("trip_count").over(origin_window),
        )
    )
