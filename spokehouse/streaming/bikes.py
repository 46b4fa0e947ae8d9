"""Bike-level streams: last known positions, usage sessions and quick turnarounds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lit, when

from spokehouse.functions.clock import seconds_between, truncate_to_interval
from spokehouse.operators.facts import (
    MONTH_KEYS,
    PLACEHOLDER_BIKE_ID,
    filter_valid_trips,
    with_month_keys,
)
from spokehouse.operators.rides import (
    SESSION_GAP_MINUTES,
    merge_sessions,
    build_single_trip_sessions,
)
from spokehouse.sources.tables import Table, file_name
from spokehouse.sources.workspace import materialized
from spokehouse.streaming.base import TripStream, append_idempotent, is_batch_committed
from spokehouse.warehouse.days import (
    get_distinct_dates,
    read_rows_for_dates,
    find_new_rows,
)

# Compact the positions table once appends have grown its row count by more than this factor.
MERGE_GROWTH_FACTOR = 3
SESSIONS_PER_FILE = 200_000
TURNAROUND_MINUTES = 10

_SESSION_TIMEOUT_SQL = f"session_end + INTERVAL {SESSION_GAP_MINUTES} MINUTES"
_TURNAROUND_INTERVAL = f"INTERVAL {TURNAROUND_MINUTES} MINUTES"


class LastPositionStream(TripStream):
    """Tracks each bike's last known position by event time rather than processing time.

    Each batch appends one row per bike, and :meth:`result` merges them on read. The table is compacted
    only when appended rows make up most of it, so a batch's amortized cost is proportional to its size.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.bikes = Table(spark, f"{folder}/bike_positions")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(
            "bikeid IS NOT NULL AND stoptime >= starttime"
        ).selectExpr(
            "bikeid",
            """struct(stoptime, starttime, filename, file_row_number, load_id,
                      end_station_id, end_latitude, end_longitude) AS latest""",
            "1L AS rows_seen",
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self.bikes, batch_id):
            return
        row_count = self.bikes.read().count() if self.bikes.exists() else 0
        compacted_count = self.bikes.note("merged_rows") or row_count
        if row_count > MERGE_GROWTH_FACTOR * compacted_count:
            self.bikes.replace(
                self._latest(batch_df.unionByName(self.bikes.read())), batch_id=batch_id
            )
        else:
            self.bikes.append(
                self._latest(batch_df), batch_id=batch_id, merged_rows=compacted_count
            )

    def result(self) -> DataFrame:
        return self._latest(self.bikes.read()).selectExpr(
            "bikeid",
            "latest.stoptime AS last_seen",
            "latest.end_station_id AS station_id",
            "latest.end_latitude AS latitude",
            "latest.end_longitude AS longitude",
            "rows_seen",
        )

    @staticmethod
    def _latest(df: DataFrame) -> DataFrame:
        return df.groupBy("bikeid").agg(
            F.max("latest").alias("latest"), F.sum("rows_seen").alias("rows_seen")
        )


class SessionStream(TripStream):
    """Sessionizes each bike's trips. A late-arriving trip can extend or merge existing sessions.

    Sessions are partitioned by start month and sorted by start time. The few long sessions, which a trip
    could extend two or more days after their start date, are stored separately under month 0. Each batch
    is merged only with those and with sessions near its own dates, and rewrites only the files that
    contain a changed session.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sessions_per_file: int = SESSIONS_PER_FILE,
    ):
        super().__init__(spark, folder)
        self.sessions = Table(
            spark,
            f"{folder}/bike_sessions",
            MONTH_KEYS,
            rebalance=False,
            max_rows_per_file=sessions_per_file,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return build_single_trip_sessions(filter_valid_trips(stream_df))

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self.sessions, batch_id):
            return
        if not self.sessions.exists():
            self.sessions.append(
                self._filed(merge_sessions(batch_df)), batch_id=batch_id
            )
            return
        with materialized(self._changes(batch_df)) as changes_df:
            stale_df = changes_df.filter("file IS NOT NULL")
            new_df = changes_df.filter("file IS NULL").drop("file")
            files = [file for (file,) in stale_df.select("file").distinct().collect()]
            unchanged_df = self.sessions.read_files(files).join(
                stale_df, ["bikeid", "session_start"], "anti"
            )
            rewritten_df = self._filed(
                new_df.unionByName(unchanged_df.drop(*MONTH_KEYS))
            )
            self.sessions.replace_files(files, rewritten_df, batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.sessions.read().drop(*MONTH_KEYS)

    @staticmethod
    def _filed(sessions_df: DataFrame) -> DataFrame:
        is_short = expr(
            f"datediff(DATE({_SESSION_TIMEOUT_SQL}), DATE(session_start)) <= 1"
        )
        partition_ts = when(is_short, col("session_start"))
        keyed_df = with_month_keys(
            sessions_df.withColumn("filed_at", partition_ts), "filed_at"
        ).drop("filed_at")
        return keyed_df.hint("rebalance", *MONTH_KEYS).sortWithinPartitions(
            *MONTH_KEYS, "session_start"
        )

    def _changes(self, batch_df: DataFrame) -> DataFrame:
        """Return the batch's new sessions and the stored ones they supersede. Only the latter have a ``file``."""
        dates = get_distinct_dates(
            batch_df,
            "session_start - INTERVAL 1 DAY",
            "session_start",
            _SESSION_TIMEOUT_SQL,
        )
        short_sessions_df, long_sessions_df = (
            stored_df.select(*batch_df.columns, file_name().alias("file"))
            for stored_df in (
                read_rows_for_dates(self.sessions, dates, "session_start"),
                self.sessions.read([self.sessions.partition(0, 0)]),
            )
        )
        candidates_df = short_sessions_df.union(long_sessions_df).join(
            batch_df.select("bikeid").distinct(), "bikeid", "semi"
        )
        return (
            merge_sessions(batch_df.unionByName(candidates_df.drop("file")))
            .unionByName(candidates_df, allowMissingColumns=True)
            .groupBy(*batch_df.columns)
            .agg(F.max("file").alias("file"), count("*").alias("sides"))
            .filter("sides = 1")
            .drop("sides")
        )


class TurnaroundStream(TripStream):
    """Appends turnarounds: a bike's arrival paired with its departure from that station within ten minutes.

    Events can be received out of order, so all distinct ``events`` are stored. A pair is emitted by the
    batch that completes it, and each batch is joined only with the events on its own dates. Arrivals and
    departures are clustered separately within each file, so each side of the join reads only its own rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.events = Table(
            spark, f"{folder}/bike_events", partition_by=MONTH_KEYS, rebalance=False
        )
        self.turnarounds = Table(spark, f"{folder}/turnarounds")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        trips_df = filter_valid_trips(stream_df).filter(
            col("bikeid") != PLACEHOLDER_BIKE_ID
        )
        events_df = trips_df.selectExpr(
            "bikeid",
            """stack(2, start_station_id, starttime, false, end_station_id, stoptime, true)
               AS (station_id, instant, is_arrival)""",
        )
        return with_month_keys(events_df, "instant")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        # The first batch has no stored events to prune, so skip the extra scan that collects its dates.
        is_first_batch = not self.events.exists()
        dates = (
            set()
            if is_first_batch
            else get_distinct_dates(
                batch_df,
                f"instant - {_TURNAROUND_INTERVAL}",
                f"instant + {_TURNAROUND_INTERVAL}",
            )
        )
        new_events_df = find_new_rows(batch_df, self.events, dates, "instant")
        clustered_df = new_events_df.hint(
            "rebalance", *MONTH_KEYS
        ).sortWithinPartitions(*MONTH_KEYS, "is_arrival")
        append_idempotent(
            self.events, clustered_df.withColumn("first_batch", lit(batch_id)), batch_id
        )
        candidates_df = (
            self.events.read()
            if is_first_batch
            else read_rows_for_dates(self.events, dates, "instant")
        )
        append_idempotent(
            self.turnarounds, self._pairs(candidates_df, batch_id), batch_id
        )

    def result(self) -> DataFrame:
        return self.turnarounds.read()

    @staticmethod
    def _pairs(events_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the arrival-departure pairs completed by this batch.

        The range join is binned: each arrival is joined only to its own ten-minute slot and the next.
        """
        join_keys = ["bikeid", "station_id"]
        slot = truncate_to_interval("instant", TURNAROUND_MINUTES)
        candidate_slots = explode(array(slot, slot + expr(_TURNAROUND_INTERVAL)))
        arrivals_df = events_df.filter("is_arrival").select(
            *join_keys,
            candidate_slots.alias("slot"),
            expr("instant AS arrived_at"),
            expr("first_batch AS came_in"),
        )
        departures_df = events_df.filter("NOT is_arrival").select(
            *join_keys,
            slot.alias("slot"),
            expr("instant AS departed_at"),
            expr("first_batch AS left_in"),
        )
        return (
            arrivals_df.join(departures_df, [*join_keys, "slot"])
            .filter(
                f"departed_at >= arrived_at AND departed_at <= arrived_at + {_TURNAROUND_INTERVAL}"
            )
            .filter(f"greatest(came_in, left_in) = {batch_id}")
            .select(*join_keys, "arrived_at", "departed_at")
            .withColumn("wait_seconds", seconds_between("arrived_at", "departed_at"))
        )
