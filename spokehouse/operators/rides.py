"""Derive relocations, idle periods, faults and sessions from each bike's ride sequence.

A ride is a distinct combination of bike, times and stations, all non-null, that does not stop
before it starts. Unlike a trip, it has no duration limits.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    struct,
)

from spokehouse.functions.clock import (
    start_of_day,
    seconds_between,
    truncate_to_interval,
)
from spokehouse.operators.facts import PLACEHOLDER_BIKE_ID
from spokehouse.operators.sequences import (
    ScanFunction,
    count_preceding,
    next_value,
    max_preceding,
    scan_by_key,
)
from spokehouse.sources.workspace import checkpoint

RIDE_ORDER = ("starttime", "stoptime", "start_station_id", "end_station_id")
RIDE_KEYS = ("bikeid", *RIDE_ORDER)

MIN_IDLE_HOURS = 168
FALSE_START_SECONDS = 120
MIN_FALSE_STARTS = 3
SESSION_GAP_MINUTES = 30
# A bike parked for this long is assumed to have been removed from the station.
MAX_PARKED_DAYS = 30


def _scan_rides_by_bike(
    records: DataFrame, scan_functions: Mapping[str, ScanFunction]
) -> DataFrame:
    keys_not_null = " AND ".join(f"{name} IS NOT NULL" for name in RIDE_KEYS)
    rides = records.filter(f"{keys_not_null} AND stoptime >= starttime").select(
        *RIDE_KEYS
    )
    return scan_by_key(rides, ["bikeid"], RIDE_ORDER, scan_functions)


def _exclude_placeholder_bikes(records: DataFrame) -> DataFrame:
    return records.filter(col("bikeid") != PLACEHOLDER_BIKE_ID)


def find_overlapping_rides(records: DataFrame) -> DataFrame:
    """Return rides that start before an earlier ride of the same bike has ended."""
    return (
        _scan_rides_by_bike(records, {"busy_until": max_preceding(col("stoptime"))})
        .filter("starttime < busy_until")
        .withColumn(
            "overlap_seconds",
            seconds_between("starttime", "least(busy_until, stoptime)"),
        )
    )


def find_idle_periods(
    records: DataFrame, as_of: date, min_hours: int = MIN_IDLE_HOURS
) -> DataFrame:
    """Return periods of at least ``min_hours`` without a ride. A bike's final period ends at ``as_of``."""
    scan_functions = {
        "busy_until": max_preceding(col("stoptime")),
        "next_start": next_value(col("starttime")),
    }
    return (
        _scan_rides_by_bike(_exclude_placeholder_bikes(records), scan_functions)
        .withColumns(
            {
                "idle_from": greatest("busy_until", "stoptime"),
                "idle_until": coalesce("next_start", start_of_day(as_of)),
            }
        )
        .filter(f"idle_until >= idle_from + INTERVAL {min_hours} HOURS")
        .selectExpr(
            "bikeid",
            "idle_from",
            "idle_until",
            "end_station_id AS station_id",
            "(idle_until - idle_from) DIV INTERVAL 1 HOUR AS idle_hours",
            "next_start IS NULL AS still_idle",
        )
    )


def compute_midnight_inventory(
    records: DataFrame, registry: DataFrame, as_of: date
) -> DataFrame:
    """Count bikes and free docks per station at each midnight up to ``as_of``, omitting empty stations.

    A bike is parked where a ride ends until its next ride starts. Rides with a null start or end
    station are included here. ``bikes_moved_later`` counts bikes whose next ride starts at another station.
    """
    rides = (
        _exclude_placeholder_bikes(records)
        .filter("stoptime >= starttime")
        .select(*RIDE_KEYS)
    )
    next_ride = next_value(struct("starttime", "start_station_id"))
    parked_until = f"least(next.starttime, stoptime + INTERVAL {MAX_PARKED_DAYS} DAYS)"
    # Most intervals do not span midnight. Drop those and aggregate identical ones before exploding by day.
    parked_intervals = (
        scan_by_key(rides, ["bikeid"], RIDE_ORDER, {"next": next_ride})
        .selectExpr(
            "end_station_id AS station_id",
            "unix_date(DATE(stoptime - INTERVAL 1 MICROSECOND)) + 1 AS first_day",
            f"unix_date(least(DATE({parked_until} - INTERVAL 1 MICROSECOND), DATE '{as_of}')) AS last_day",
            "next.start_station_id <> end_station_id AS is_moved",
        )
        .filter("station_id IS NOT NULL AND first_day <= last_day")
        .groupBy("station_id", "first_day", "last_day")
        .agg(count("*").alias("bikes"), count_if("is_moved").alias("moved"))
    )
    return (
        parked_intervals.withColumn("day", explode(sequence("first_day", "last_day")))
        .groupBy("station_id", date_from_unix_date("day").alias("stock_date"))
        .agg(F.sum("bikes").alias("bikes"), F.sum("moved").alias("bikes_moved_later"))
        .join(registry.select("station_id", "capacity"), "station_id", "left")
        .withColumn("free_docks", expr("capacity - least(bikes, capacity)"))
    )


def relocations(records: DataFrame) -> DataFrame:
    """Count, per station pair, how often a bike ended a ride at one and started its next at the other."""
    next_ride = next_value(struct("starttime", "start_station_id"))
    return (
        _scan_rides_by_bike(_exclude_placeholder_bikes(records), {"next": next_ride})
        .filter(
            "next.starttime >= stoptime AND next.start_station_id <> end_station_id"
        )
        .groupBy(
            expr("end_station_id AS from_station_id"),
            expr("next.start_station_id AS to_station_id"),
        )
        .agg(
            count("*").alias("relocations"),
            count_distinct("bikeid").alias("bikes_moved"),
            avg(seconds_between("stoptime", "next.starttime")).alias("avg_gap_seconds"),
            F.max("next.starttime").alias("last_seen"),
        )
    )


def find_false_start_runs(
    records: DataFrame, min_length: int = MIN_FALSE_STARTS
) -> DataFrame:
    """Return runs of consecutive false starts: very short rides that end at their start station."""
    is_false_start = expr("start_station_id = end_station_id") & (
        seconds_between("starttime", "stoptime") < FALSE_START_SECONDS
    )
    # Gaps and islands: false starts in the same run share the same count of preceding normal rides.
    scan_functions = {
        "proper_rides": count_preceding(~is_false_start),
        "next_start": next_value(col("starttime")),
    }
    runs = checkpoint(
        _scan_rides_by_bike(_exclude_placeholder_bikes(records), scan_functions)
        .filter(is_false_start)
        .groupBy("bikeid", "proper_rides")
        .agg(
            count("*").alias("false_starts"),
            F.min(struct(*RIDE_ORDER)).alias("opening"),
            F.max(struct(*RIDE_ORDER, "next_start")).alias("closing"),
        )
        .filter(col("false_starts") >= min_length)
    )
    numbered_runs = scan_by_key(
        runs, ["bikeid"], ["proper_rides"], {"earlier_runs": count_preceding(lit(True))}
    )
    return numbered_runs.selectExpr(
        "bikeid",
        "INT(earlier_runs + 1) AS run_number",
        "false_starts",
        "opening.start_station_id AS station_id",
        "opening.starttime AS first_starttime",
        "closing.stoptime AS last_stoptime",
        "closing.next_start AS next_ride_at",
    )


def build_single_trip_sessions(trips: DataFrame) -> DataFrame:
    """Convert each trip with a non-null bike id to its own session, as input for :func:`merge_sessions`."""
    return trips.filter("bikeid IS NOT NULL").selectExpr(
        "bikeid",
        "starttime AS session_start",
        "stoptime AS session_end",
        "1L AS trip_count",
        "duration_seconds AS ride_seconds",
    )


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge a bike's sessions when one starts within 30 minutes of another's end.

    Sessions that start in the same 30-minute bucket always merge. Pre-aggregating them with a plain
    ``groupBy`` limits the window input to 48 rows per bike and day.
    """
    session_aggs = (
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("trip_count").alias("trip_count"),
        F.sum("ride_seconds").alias("ride_seconds"),
    )
    bike_window = Window.partitionBy("bikeid").orderBy("session_start")
    latest_end = F.max("session_end").over(
        bike_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = expr(
        f"session_start > latest_end + INTERVAL {SESSION_GAP_MINUTES} MINUTES"
    )
    return (
        sessions.groupBy(
            "bikeid",
            truncate_to_interval("session_start", SESSION_GAP_MINUTES).alias("slot"),
        )
        .agg(*session_aggs)
        .withColumn("latest_end", latest_end)
        .withColumn("gaps_so_far", count_if(is_new_session).over(bike_window))
        .groupBy("bikeid", "gaps_so_far")
        .agg(*session_aggs)
        .drop("gaps_so_far")
    )
