"""Jobs that backfill a stream from a stored feed and return its final table.

The feed is written to the stream's input directory in several batches. The stream is stopped after
each batch and restarted from its checkpoint for the next.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators.facts import MONTH_KEYS, ROUTE_KEYS
from spokehouse.plans.common import (
    REPORTING_DATE,
    assign_batch_number,
    resolve_output_dir,
)
from spokehouse.sources.feeds import ROW_KEYS, STATION_REGISTRY
from spokehouse.streaming.base import TripStream
from spokehouse.streaming.bikes import (
    LastPositionStream,
    SessionStream,
    TurnaroundStream,
)
from spokehouse.streaming.stations import (
    HourlyDepartureStream,
    SurgeStream,
    TopDestinationStream,
)
from spokehouse.streaming.trips import DistinctTripStream, FactStream


def _run_backfill(stream: TripStream, data_dir: str) -> DataFrame:
    return stream.replay(
        stream.feed.read(stream.spark, data_dir), assign_batch_number()
    )


def stream_raw_to_facts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Transform incoming raw payloads into fact rows and quarantine the rejected rows."""
    stream = FactStream(spark, resolve_output_dir(spark, output_dir), as_of)
    return _run_backfill(stream, data_dir).select(
        "trip_id",
        "starttime",
        "stoptime",
        "duration_seconds",
        *ROUTE_KEYS,
        "bikeid",
        *MONTH_KEYS,
        *ROW_KEYS,
    )


def stream_deduplicate_trips(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Emit each trip exactly once, even when rows or entire files are redelivered."""
    return _run_backfill(
        DistinctTripStream(spark, resolve_output_dir(spark, output_dir)), data_dir
    )


def stream_hourly_departures(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain departure counts per station and hour, including late-arriving files."""
    return _run_backfill(
        HourlyDepartureStream(spark, resolve_output_dir(spark, output_dir)), data_dir
    )


def stream_station_surges(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert when a station's departures in a one-hour sliding window reach 25% of its dock count."""
    registry_df = STATION_REGISTRY.read(spark, data_dir)
    return _run_backfill(
        SurgeStream(spark, resolve_output_dir(spark, output_dir), registry_df), data_dir
    )


def stream_top_destinations(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain the top three destinations for each station."""
    return _run_backfill(
        TopDestinationStream(spark, resolve_output_dir(spark, output_dir)), data_dir
    )


def stream_bike_last_position(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Track each bike's last known position without letting late-arriving files overwrite newer state."""
    return _run_backfill(
        LastPositionStream(spark, resolve_output_dir(spark, output_dir)), data_dir
    )


def stream_bike_sessions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Group each bike's incoming trips into sessions of continuous use."""
    return _run_backfill(
        SessionStream(spark, resolve_output_dir(spark, output_dir)), data_dir
    )


def stream_bike_turnarounds(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Join arrivals to departures of the same bike to find stations with quick turnarounds."""
    return _run_backfill(
        TurnaroundStream(spark, resolve_output_dir(spark, output_dir)), data_dir
    )
