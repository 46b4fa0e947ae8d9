"""Defaults and I/O helpers shared across jobs."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spokehouse.functions.clock import start_of_day
from spokehouse.operators.facts import build_trip_facts, filter_valid_trips
from spokehouse.operators.stations import build_station_dimension
from spokehouse.operators.tuning import repartition_small_input
from spokehouse.sources.feeds import RAW_TRIPS, TRIP_RECORDS
from spokehouse.sources.tables import Table
from spokehouse.sources.workspace import generate_temp_path
from spokehouse.warehouse.build import read_model

log = logging.getLogger(__name__)

# Default reporting date, fixed so that reruns are reproducible.
REPORTING_DATE = date(2026, 6, 15)
# Load-time cutoffs at which a backfill splits a feed into successive batches.
BATCH_CUTOFFS = (date(2025, 1, 1), date(2026, 1, 1))


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a new directory in the shared workspace."""
    resolved_dir = output_dir or generate_temp_path(spark, "output")
    log.info("storing under %s", resolved_dir)
    return resolved_dir


def overwrite_and_read(df: DataFrame, table: Table) -> DataFrame:
    """Overwrite ``table`` with ``df`` and read it back."""
    table.replace(df)
    return table.read()


def read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed, repartitioning it if needed so that parsing uses all cores."""
    return repartition_small_input(RAW_TRIPS.read(spark, data_dir))


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_trips(TRIP_RECORDS.read(spark, data_dir))


def read_facts(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Read the trip facts from ``warehouse_dir`` if given, otherwise build them from the feed."""
    if warehouse_dir:
        return read_model(spark, warehouse_dir, "facts")
    return build_trip_facts(TRIP_RECORDS.read(spark, data_dir), as_of)


def read_stations(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Read the station dimension from ``warehouse_dir`` if given, otherwise build it from the feed."""
    if warehouse_dir:
        return read_model(spark, warehouse_dir, "stations")
    return build_station_dimension(TRIP_RECORDS.read(spark, data_dir), as_of)


def is_loaded_before(day: date) -> Column:
    return col("loaded_at") < start_of_day(day)


def assign_batch_number(cutoffs: Sequence[date] = BATCH_CUTOFFS) -> Column:
    """Return the batch number: 1 for rows loaded before the first cutoff, incremented at each cutoff."""
    return sum(((~is_loaded_before(cutoff)).cast("int") for cutoff in cutoffs), lit(1))
