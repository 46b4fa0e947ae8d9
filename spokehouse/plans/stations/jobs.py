"""Jobs that build station tables and repair station data in trip records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators import positions, stations
from spokehouse.plans.common import (
    REPORTING_DATE,
    resolve_output_dir,
    read_stations,
    overwrite_and_read,
)
from spokehouse.sources.feeds import STATION_REGISTRY, TRIP_RECORDS
from spokehouse.sources.tables import Table
from spokehouse.warehouse.models import station_table


def build_station_dimension(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Write the station dimension, derived from trip starts and ends, and return its activity metrics.

    There is one row per observed combination of station id, name and coordinates. The table also
    includes the columns of :func:`station_operating_status`.
    """
    table = station_table(spark, resolve_output_dir(spark, output_dir))
    return overwrite_and_read(read_stations(spark, data_dir, as_of), table).select(
        *stations.VARIANT_KEYS,
        "total_trip_activities",
        "active_days_count",
        "avg_daily_activities",
        "subscriber_activities",
        "customer_activities",
        "pct_subscriber",
        "first_activity_date",
        "last_activity_date",
        "operational_days",
        "performance_tier",
    )


def station_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct visits per station variant and day, which roll up to the dimension's totals."""
    return stations.aggregate_daily_activity(TRIP_RECORDS.read(spark, data_dir))


def station_operating_status(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Flag the rows of the station dimension as new, dormant, high-performing or stable."""
    return read_stations(spark, data_dir, as_of).select(
        *stations.VARIANT_KEYS, "idle_days", "activity_recency", "operational_status"
    )


def current_station_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current dimension row for each station id, as a lookup for names and tiers."""
    return stations.get_current_stations(read_stations(spark, data_dir))


def unique_station_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per station id with its most common name and coordinates, and its visit count."""
    return stations.get_unique_stations(TRIP_RECORDS.read(spark, data_dir))


def station_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write station renames and relocations observed in trips as SCD Type 2 rows with validity periods."""
    table = Table(spark, f"{resolve_output_dir(spark, output_dir)}/station_history")
    return overwrite_and_read(
        stations.build_station_versions(TRIP_RECORDS.read(spark, data_dir)), table
    )


def reconcile_station_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile observed stations with the registry to find unlisted, unused, renamed or moved ones."""
    observed_df = stations.get_unique_stations(TRIP_RECORDS.read(spark, data_dir))
    return stations.reconcile_stations(
        observed_df, STATION_REGISTRY.read(spark, data_dir)
    )


def repair_start_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing, zero or swapped start coordinates with the station's last valid position."""
    return positions.repaired_start_positions(TRIP_RECORDS.read(spark, data_dir))


def snap_dockless_trip_ends(
    spark: SparkSession, data_dir: str, *, radius_km: float = positions.SNAP_RADIUS_KM
) -> DataFrame:
    """Snap dockless trip ends to the nearest registered station within ``radius_km``."""
    records_df = TRIP_RECORDS.read(spark, data_dir)
    registry_df = STATION_REGISTRY.read(spark, data_dir)
    return positions.snap_trip_ends(records_df, registry_df, radius_km)
