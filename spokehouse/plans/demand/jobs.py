"""Jobs that analyse bike demand by location and time to support rebalancing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators import flows, rebalancing, rides
from spokehouse.plans.common import (
    REPORTING_DATE,
    resolve_output_dir,
    read_facts,
    read_stations,
    read_trips,
)
from spokehouse.sources.feeds import STATION_REGISTRY, TRIP_RECORDS
from spokehouse.sources.tables import Table
from spokehouse.sources.workspace import materialize
from spokehouse.warehouse.models import publish_hourly


def hourly_station_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORTING_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Publish and return the KPI view of departures per station and hour, with station names and tiers."""
    facts_df = read_facts(spark, data_dir, as_of, warehouse_dir)
    stations_df = read_stations(spark, data_dir, as_of, warehouse_dir)
    return publish_hourly(facts_df, stations_df)


def hourly_station_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute departures, arrivals and net outflow per station and hour."""
    return flows.compute_hourly_net_flow(read_trips(spark, data_dir))


def station_daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily departures per station, with rolling totals, prior-year values and spikes."""
    return flows.compute_daily_trends(read_trips(spark, data_dir))


def station_rebalancing_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bikes and free docks that each station needs at midnight to meet the day's demand."""
    registry_df = STATION_REGISTRY.read(spark, data_dir)
    return flows.compute_rebalancing_need(read_trips(spark, data_dir), registry_df)


def station_bike_stock(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Reconstruct each station's midnight inventory of bikes and free docks from the ride history."""
    records_df = TRIP_RECORDS.read(spark, data_dir)
    registry_df = STATION_REGISTRY.read(spark, data_dir)
    return rides.compute_midnight_inventory(records_df, registry_df, as_of)


def _read_and_match_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    records_df = TRIP_RECORDS.read(spark, data_dir)
    registry_df = STATION_REGISTRY.read(spark, data_dir)
    return rebalancing.match_stations(
        rebalancing.compute_nightly_surpluses(records_df, registry_df)
    )


def plan_rebalancing_moves(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Plan nightly truck moves from stations with a bike surplus to nearby stations with a deficit.

    Each row moves ``bikes`` between two stations on the night after ``activity_date``. Imbalances
    that no move resolves are written to the ``unsettled_bikes`` table.
    """
    matched_df = materialize(_read_and_match_stations(spark, data_dir))
    unsettled_table = Table(
        spark, f"{resolve_output_dir(spark, output_dir)}/unsettled_bikes"
    )
    unsettled_table.replace(rebalancing.unsettled_bikes(matched_df))
    return rebalancing.build_truck_moves(matched_df)


def unsettled_station_imbalances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's remaining imbalance after the nightly truck moves, with the reason."""
    return rebalancing.unsettled_bikes(_read_and_match_stations(spark, data_dir))


def grid_flow_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    cells_per_degree: int = flows.CELLS_PER_DEGREE,
) -> DataFrame:
    """Aggregate flows between grid cells, including dockless rides, to show gaps in station coverage."""
    return flows.aggregate_grid_flows(
        TRIP_RECORDS.read(spark, data_dir), cells_per_degree
    )
