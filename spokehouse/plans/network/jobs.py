"""Jobs that run graph algorithms on the station network."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators import network
from spokehouse.plans.common import resolve_output_dir, read_trips, overwrite_and_read
from spokehouse.sources.feeds import TRIP_RECORDS
from spokehouse.sources.tables import Table


def station_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by PageRank over the trip graph."""
    return network.compute_station_pagerank(read_trips(spark, data_dir))


def station_network_components(
    spark: SparkSession, data_dir: str, *, min_trips: int = network.MIN_REGULAR_TRIPS
) -> DataFrame:
    """Find the connected components of the station graph, using only regularly ridden routes."""
    return network.find_subnetworks(read_trips(spark, data_dir), min_trips)


def station_travel_times(
    spark: SparkSession, data_dir: str, *, min_trips: int = network.MIN_REGULAR_TRIPS
) -> DataFrame:
    """Compute shortest-path travel times from the busiest station to all others over observed routes."""
    return network.compute_travel_times(read_trips(spark, data_dir), min_trips)


def station_service_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into crew service zones so that most trips start and end in the same zone."""
    return network.detect_service_zones(read_trips(spark, data_dir))


def resolve_station_identities(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write a mapping that resolves renumbered and misspelled station ids to a canonical identity."""
    table = Table(spark, f"{resolve_output_dir(spark, output_dir)}/station_identities")
    return overwrite_and_read(
        network.station_identities(TRIP_RECORDS.read(spark, data_dir)), table
    )
