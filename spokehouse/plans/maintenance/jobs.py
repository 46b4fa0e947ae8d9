"""Jobs that apply late-arriving and reloaded rows to existing tables without a full rebuild.

Each job first bootstraps its initial state, unless it already exists in ``output_dir``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators.facts import ROUTE_KEYS
from spokehouse.plans.common import (
    BATCH_CUTOFFS,
    REPORTING_DATE,
    assign_batch_number,
    is_loaded_before,
    resolve_output_dir,
)
from spokehouse.sources.feeds import ROW_KEYS, TRIP_RECORDS, TRIP_RELOADS
from spokehouse.warehouse import compaction
from spokehouse.warehouse.models import fact_table, facts_by_month
from spokehouse.warehouse.months import refresh_months, build_refresh_report
from spokehouse.warehouse.reloads import RestatementProcessor, TripStore
from spokehouse.warehouse.station_totals import StationTotals


def merge_trip_reloads(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert reloaded rows into the trip table, keeping the latest version and removing voided rows."""
    store = TripStore(spark, resolve_output_dir(spark, output_dir))
    if not store.table.exists():
        store.initialise(TRIP_RECORDS.read(spark, data_dir))
    store.merge(TRIP_RELOADS.read(spark, data_dir))
    return store.trips().select(
        *ROW_KEYS,
        "loaded_at",
        "starttime",
        "stoptime",
        "duration_seconds",
        *ROUTE_KEYS,
        "bikeid",
        "usertype",
        "outcome",
    )


def restate_route_totals(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Restate the published monthly route totals after reloads and report those that changed.

    Rerunning with the same ``output_dir`` applies any new rows from either feed.
    """
    processor = RestatementProcessor(spark, resolve_output_dir(spark, output_dir))
    return processor.update(
        TRIP_RECORDS.read(spark, data_dir), TRIP_RELOADS.read(spark, data_dir)
    )


def refresh_changed_months(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    loaded_since: date = BATCH_CUTOFFS[-1],
) -> DataFrame:
    """Refresh only the fact table partitions with late-arriving trips, and return a report per month."""
    records_df = TRIP_RECORDS.read(spark, data_dir)
    table = fact_table(spark, resolve_output_dir(spark, output_dir))
    if not table.exists():
        table.replace(
            facts_by_month(records_df.filter(is_loaded_before(loaded_since)), as_of)
        )
    refresh_months(table, records_df, loaded_since, as_of)
    return build_refresh_report(table, loaded_since)


def incremental_station_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = BATCH_CUTOFFS,
) -> DataFrame:
    """Update station totals incrementally without double-counting redelivered visits.

    ``cutoffs`` splits the loads not yet processed in ``output_dir`` into batches.
    """
    state = StationTotals(spark, resolve_output_dir(spark, output_dir))
    state.add_new(TRIP_RECORDS.read(spark, data_dir), assign_batch_number(cutoffs))
    return state.totals.read()


def compact_fact_table(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    rows_per_file: int = compaction.ROWS_PER_FILE,
) -> DataFrame:
    """Compact the small files that incremental loads leave in the fact table, and return a report per month.

    If ``output_dir`` already has a fact table, it is compacted without reading the feed.
    """
    table = fact_table(spark, resolve_output_dir(spark, output_dir), rows_per_file)
    if not table.exists():
        table.replace(
            compaction.partition_facts_by_delivery(
                TRIP_RECORDS.read(spark, data_dir), as_of
            )
        )
    return compaction.build_compaction_report(
        table, files_before=compaction.compact(table)
    )
