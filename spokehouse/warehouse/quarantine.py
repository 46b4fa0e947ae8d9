"""Quarantine raw rows that produce no fact row, so that rejects can be audited and repaired."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators.audits import ACCEPTED, rejected_rows, with_rejection_reason
from spokehouse.operators.facts import IS_VALID_TRIP, ROUTE_KEYS
from spokehouse.operators.payloads import TIMESTAMP_FIELDS, with_trip_fields
from spokehouse.operators.tuning import repartition_small_input
from spokehouse.sources.feeds import ROW_KEYS
from spokehouse.sources.tables import Table
from spokehouse.sources.workspace import materialize


def quarantine_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/quarantine", partition_by=["reason"])


def quarantine_rejects(raw_df: DataFrame, table: Table) -> None:
    """Overwrite ``table`` with the rejected rows of ``raw_df``, after checking that row counts reconcile.

    Valid trips are counted with the fact table's own predicate, so the check fails if the rejection
    rules ever drift from that predicate.
    """
    validated_df = with_rejection_reason(
        with_trip_fields(
            repartition_small_input(raw_df), *TIMESTAMP_FIELDS, *ROUTE_KEYS
        )
    )
    results_df = materialize(
        validated_df.selectExpr(
            *ROW_KEYS, "reason", "raw_data", f"{IS_VALID_TRIP} AS is_trip"
        )
    )
    trip_count, reject_count = results_df.selectExpr(
        "count_if(is_trip)", f"count_if(reason <> '{ACCEPTED}')"
    ).first()
    if trip_count + reject_count != (raw_count := raw_df.count()):
        raise RuntimeError(
            f"{trip_count} trips and {reject_count} rejects do not add up to {raw_count} raw rows"
        )
    table.replace(
        rejected_rows(results_df), accepted_rows=trip_count, rejected_rows=reject_count
    )
