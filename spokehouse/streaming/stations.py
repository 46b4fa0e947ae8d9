"""Station-level streams: hourly departures, surge alerts and top destinations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from spokehouse.functions.clock import truncate_to_hour, truncate_to_interval
from spokehouse.operators.facts import (
    MONTH_KEYS,
    ROUTE_KEYS,
    filter_one_way_trips,
    filter_valid_trips,
    with_month_keys,
)
from spokehouse.operators.flows import STATION_HOUR_KEYS, with_activity_level
from spokehouse.sources.tables import Table
from spokehouse.streaming.base import TripStream, is_batch_committed, upsert_idempotent

WINDOW_MINUTES = 60
SLIDE_MINUTES = 15
# A window is a surge when its departures multiplied by this factor reach the station's capacity.
DOCKS_PER_DEPARTURE = 4
LEADERBOARD_PLACES = 3


class HourlyDepartureStream(TripStream):
    """Incrementally aggregates departure counts by station and hour."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.hours = Table(
            spark, f"{folder}/hourly_departures", partition_by=MONTH_KEYS
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_month_keys(filter_valid_trips(stream_df)).select(
            expr("start_station_id AS station_id"),
            truncate_to_hour("starttime").alias("activity_hour_ts"),
            *MONTH_KEYS,
            expr("1L AS departures"),
            expr("BIGINT(usertype = 'Subscriber') AS subscriber_departures"),
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert_idempotent(self.hours, batch_df, self._summed, batch_id)

    def result(self) -> DataFrame:
        return self.hours.read().drop(*MONTH_KEYS)

    @staticmethod
    def _summed(df: DataFrame) -> DataFrame:
        return with_activity_level(
            df.groupBy(*STATION_HOUR_KEYS, *MONTH_KEYS).agg(
                F.sum("departures").alias("departures"),
                F.sum("subscriber_departures").alias("subscriber_departures"),
            )
        )


class SurgeStream(TripStream):
    """Maintains one alert per one-hour sliding window in which departures reach 25% of station capacity.

    State is a count per 15-minute slot, a quarter of the size of a count per window. Alerts are
    recomputed from this state for the months that each batch affects.
    """

    def __init__(self, spark: SparkSession, folder: str, registry_df: DataFrame):
        super().__init__(spark, folder)
        self.docks = registry_df.filter("capacity > 0").select("station_id", "capacity")
        self.slots = Table(spark, f"{folder}/slot_departures", partition_by=MONTH_KEYS)
        self.alerts = Table(spark, f"{folder}/surge_alerts", partition_by=MONTH_KEYS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Store each slot in the month partition of every window that covers it, which can be two partitions.
        earliest_window_sql = (
            f"slot - INTERVAL {WINDOW_MINUTES - SLIDE_MINUTES} MINUTES"
        )
        months_sql = f"array(trunc(DATE(slot), 'month'), trunc(DATE({earliest_window_sql}), 'month'))"
        slots_df = filter_valid_trips(stream_df).select(
            expr("start_station_id AS station_id"),
            truncate_to_interval("starttime", SLIDE_MINUTES).alias("slot"),
            expr("1L AS departures"),
        )
        exploded_df = slots_df.withColumn(
            "month", expr(f"explode(array_distinct({months_sql}))")
        )
        return with_month_keys(exploded_df, "month").drop("month")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_partitions = upsert_idempotent(
            self.slots, batch_df, self._summed, batch_id
        )
        if not is_batch_committed(self.alerts, batch_id):
            surges_df = self._surges(self.slots.read(affected_partitions))
            self.alerts.replace_partitions(
                affected_partitions, surges_df, batch_id=batch_id
            )

    def result(self) -> DataFrame:
        return self.alerts.read().drop(*MONTH_KEYS)

    @staticmethod
    def _summed(df: DataFrame) -> DataFrame:
        return df.groupBy("station_id", "slot", *MONTH_KEYS).agg(
            F.sum("departures").alias("departures")
        )

    def _surges(self, slots_df: DataFrame) -> DataFrame:
        window_starts = (
            f"slot - INTERVAL {offset} MINUTES"
            for offset in range(0, WINDOW_MINUTES, SLIDE_MINUTES)
        )
        return (
            slots_df.join(self.docks, "station_id")
            .withColumn(
                "window_start", expr(f"explode(array({', '.join(window_starts)}))")
            )
            .filter("month(window_start) = trip_month")
            .groupBy("station_id", "window_start", "capacity", *MONTH_KEYS)
            .agg(F.sum("departures").alias("departures"))
            .filter(f"{DOCKS_PER_DEPARTURE} * departures >= capacity")
            .selectExpr(
                "station_id",
                "window_start",
                f"window_start + INTERVAL {WINDOW_MINUTES} MINUTES AS window_end",
                "departures",
                "capacity",
                *MONTH_KEYS,
            )
        )


class TopDestinationStream(TripStream):
    """Maintains each station's top three destinations, ranked from the running totals in ``routes``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.routes = Table(spark, f"{folder}/route_counts")
        self.leaderboard = Table(spark, f"{folder}/top_destinations")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        trips_df = filter_one_way_trips(filter_valid_trips(stream_df))
        return trips_df.selectExpr(
            *ROUTE_KEYS, "1L AS trip_count", "starttime AS last_trip_date"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert_idempotent(self.routes, batch_df, self._summed, batch_id)
        rank_window = Window.partitionBy("start_station_id").orderBy(
            desc("trip_count"), desc("last_trip_date"), "end_station_id"
        )
        self.leaderboard.replace(
            self.routes.read()
            .withColumn("place", row_number().over(rank_window))
            .filter(col("place") <= LEADERBOARD_PLACES)
            .select(
                "start_station_id",
                "place",
                "end_station_id",
                "trip_count",
                "last_trip_date",
            )
        )

    def result(self) -> DataFrame:
        return self.leaderboard.read()

    @staticmethod
    def _summed(df: DataFrame) -> DataFrame:
        return df.groupBy(*ROUTE_KEYS).agg(
            F.sum("trip_count").alias("trip_count"),
            F.max("last_trip_date").alias("last_trip_date"),
        )
