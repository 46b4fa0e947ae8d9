"""Incrementally ingest new files from the landing folder into the warehouse.

Each table records the last load run it contains in the same commit as the data, so a run that is
interrupted at any point is completed by the next one.
"""

from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from spokehouse.operators import stations
from spokehouse.operators.audits import rejected_rows, with_rejection_reason
from spokehouse.operators.facts import MONTH_KEYS, with_month_keys
from spokehouse.operators.recovery import parse_records_with_recovery
from spokehouse.operators.staging import stage_records
from spokehouse.operators.tuning import run_concurrently
from spokehouse.sources import landing
from spokehouse.sources.tables import Table
from spokehouse.sources.workspace import materialize
from spokehouse.warehouse.build import open_warehouse
from spokehouse.warehouse.days import (
    get_distinct_dates,
    get_month_partitions,
    find_new_rows,
)
from spokehouse.warehouse.loading import FileLoader
from spokehouse.warehouse.models import (
    fact_table,
    facts_by_month,
    staged_table,
    station_table,
)
from spokehouse.warehouse.quarantine import quarantine_table


def ingest(
    spark: SparkSession, landing_folder: str, folder: str, as_of: date
) -> dict[str, DataFrame]:
    """Ingest new files from ``landing_folder`` into the warehouse in ``folder``.

    Trips in misnamed files are recovered. Rows keep the age and freshness values from the run that added
    them. If there are no new files, no data changes. Publishes the views and returns all models by name.
    """
    loader = FileLoader(spark, folder)
    loaded_files_df = loader.ledger.read() if loader.ledger.exists() else None
    loader.load(landing.read_new_files(spark, landing_folder, loaded_files_df))
    latest_run = loader.ledger.note("last_run")

    def get_pending_runs(table: Table) -> range:
        return range(table.note("last_run", 0) + 1, latest_run + 1)

    @cache
    def parse_and_validate(runs: range) -> DataFrame:
        return materialize(
            with_rejection_reason(parse_records_with_recovery(loader.raw(runs)))
        )

    staged = staged_table(spark, folder)
    quarantine = quarantine_table(spark, folder)
    if runs := get_pending_runs(staged):
        staged.append(
            stage_records(parse_and_validate(runs), as_of), last_run=latest_run
        )
    commit_metadata = {"last_run": latest_run, "staged_version": staged.version()}
    facts = fact_table(spark, folder)
    station_dim = station_table(spark, folder)

    def append_rejects() -> None:
        if runs := get_pending_runs(quarantine):
            quarantine.append(
                rejected_rows(parse_and_validate(runs)), **commit_metadata
            )

    def append_facts() -> None:
        if runs := get_pending_runs(facts):
            facts.append(
                facts_by_month(parse_and_validate(runs), as_of), **commit_metadata
            )

    def update_stations() -> None:
        if runs := get_pending_runs(station_dim):
            activity_df = _recompute_station_months(folder, parse_and_validate(runs))
            station_dim.replace(
                stations.build_dimension_from_monthly_activity(activity_df, as_of),
                **commit_metadata,
            )

    run_concurrently(spark, append_rejects, append_facts, update_stations)
    return open_warehouse(spark, folder, as_of)


def _recompute_station_months(folder: str, records: DataFrame) -> DataFrame:
    """Recompute station activity for the months in ``records`` and return all months. Idempotent."""
    visits_table = Table(
        records.sparkSession, f"{folder}/station_visits", partition_by=MONTH_KEYS
    )
    activity_table = Table(records.sparkSession, f"{folder}/station_months")
    incoming_df = with_month_keys(stations.visits(records), "visit_time")
    dates = get_distinct_dates(incoming_df, "visit_time")
    visits_table.append(find_new_rows(incoming_df, visits_table, dates, "visit_time"))
    activity_df = stations.aggregate_monthly_activity(
        visits_table.read(get_month_partitions(visits_table, dates))
    )
    if activity_table.exists():
        is_recomputed = col("month_start").isin({day.replace(day=1) for day in dates})
        activity_df = activity_df.unionByName(
            activity_table.read().filter(~is_recomputed)
        )
    activity_table.replace(activity_df)
    return activity_table.read()


def build_file_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each loaded file's row counts across the raw, rejected, staged and fact tables."""
    loader = FileLoader(spark, folder)
    station_ids_df = materialize(
        station_table(spark, folder).read().select("station_id").distinct()
    )
    facts_df = fact_table(spark, folder).read()
    for side in ("start", "end"):
        facts_df = facts_df.join(
            station_ids_df.toDF(f"known_{side}"),
            expr(f"{side}_station_id = known_{side}"),
            "left",
        )
    aggregations = [
        (loader.raw(), ["count(*) AS loaded_lines"]),
        (loader.quarantine(), ["count(*) AS rejected_lines"]),
        (
            staged_table(spark, folder).read(),
            ["count(*) AS staged_rows", "count(recovered_as) AS recovered_rows"],
        ),
        (
            facts_df,
            [
                "count(*) AS fact_rows",
                "sum(duration_seconds) AS fact_seconds",
                "count_if(known_start IS NULL OR known_end IS NULL) AS orphan_facts",
            ],
        ),
    ]
    report_df = loader.ledger.read().select("filename", "run_number")
    for df, agg_exprs in aggregations:
        report_df = report_df.join(
            df.groupBy("filename").agg(*map(expr, agg_exprs)), "filename", "left"
        )
    return report_df.fillna(0)
