"""Trip-level streams: loading facts from raw payloads and deduplicating trips."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators.audits import rejected_rows, with_rejection_reason
from spokehouse.operators.facts import MONTH_KEYS, with_duration, with_month_keys
from spokehouse.operators.rides import RIDE_KEYS
from spokehouse.operators.staging import parse_records
from spokehouse.operators.tuning import repartition_small_input
from spokehouse.sources.feeds import RAW_TRIPS
from spokehouse.sources.tables import Table
from spokehouse.sources.workspace import cached
from spokehouse.streaming.base import TripStream, append_idempotent
from spokehouse.warehouse.days import get_distinct_dates, find_new_rows
from spokehouse.warehouse.models import fact_table, facts_by_month
from spokehouse.warehouse.quarantine import quarantine_table


class FactStream(TripStream):
    """Appends valid raw rows to ``facts`` and rejected ones, with their rejection reason, to ``quarantine``."""

    feed = RAW_TRIPS

    def __init__(self, spark: SparkSession, folder: str, as_of: date):
        super().__init__(spark, folder)
        self.as_of = as_of
        self.facts = fact_table(spark, folder)
        self.quarantine = quarantine_table(spark, folder)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = with_rejection_reason(
            parse_records(repartition_small_input(batch_df))
        )
        with cached(validated_df):
            append_idempotent(
                self.facts, facts_by_month(validated_df, self.as_of), batch_id
            )
            append_idempotent(self.quarantine, rejected_rows(validated_df), batch_id)

    def result(self) -> DataFrame:
        return self.facts.read()


class DistinctTripStream(TripStream):
    """Deduplicates trips across batches, no matter how late a duplicate arrives.

    Duplicates share a start date, so each batch is checked only against stored trips on its own dates.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.trips = Table(spark, f"{folder}/distinct_trips", partition_by=MONTH_KEYS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        trips_df = stream_df.filter(
            "starttime IS NOT NULL AND stoptime IS NOT NULL"
        ).select(*RIDE_KEYS)
        return with_month_keys(with_duration(trips_df))

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        new_trips_df = find_new_rows(
            batch_df, self.trips, get_distinct_dates(batch_df, "starttime"), "starttime"
        )
        append_idempotent(self.trips, new_trips_df, batch_id)

    def result(self) -> DataFrame:
        return self.trips.read().drop(*MONTH_KEYS)
