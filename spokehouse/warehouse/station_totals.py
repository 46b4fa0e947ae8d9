"""Incrementally update the station dimension's totals."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, to_date

from spokehouse.operators.facts import MONTH_KEYS, with_month_keys
from spokehouse.operators.stations import VARIANT_KEYS, visits
from spokehouse.sources.arrivals import split_new_batches, compute_high_water_marks
from spokehouse.sources.tables import Table
from spokehouse.warehouse.days import (
    get_distinct_dates,
    read_rows_for_dates,
    find_new_rows,
)


class StationTotals:
    """Maintains ``totals`` per station variant and the deduplicated ``visits`` they aggregate.

    A batch is deduplicated only against stored visits on the dates it contains. Each table
    records its last committed batch, so a batch can be replayed after a failure at any point.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.visits = Table(spark, f"{folder}/station_visits", partition_by=MONTH_KEYS)
        self.totals = Table(spark, f"{folder}/station_totals")
        self.ledger = Table(spark, f"{folder}/counted_loads")

    def add_new(self, feed: DataFrame, batch_key: Column) -> None:
        """Process the rows of an append-only feed not yet in the ``ledger``, one batch per ``batch_key``."""
        batches = list(split_new_batches(feed, self.ledger, batch_key).values())
        if not batches and not self.ledger.exists():
            batches = [feed.limit(0)]
        for records in batches:
            # An interrupted batch may have had fewer rows than this one, so its ID is not reused.
            batch_id = self.visits.note("batch", 0) + 1
            is_resumed = self.totals.note("batch", 0) > self.ledger.note("batch", 0)
            self.add_batch(records, batch_id, is_resumed)
            self.ledger.append(compute_high_water_marks(records), batch=batch_id)

    def add_batch(
        self, records: DataFrame, batch_id: int, is_resumed: bool = False
    ) -> None:
        """Add the new visits in ``records`` to the totals. Batch IDs increase from 1.

        If ``is_resumed`` is true, ``added_by_last_batch`` also includes the previous batch's count.
        """
        if self.totals.note("batch", 0) >= batch_id:
            return
        if self.visits.note("batch", 0) < batch_id:
            self._store_new_visits(
                with_month_keys(visits(records), "visit_time"), batch_id
            )
        self._update_totals(batch_id, is_resumed)

    def _store_new_visits(self, incoming_df: DataFrame, batch_id: int) -> None:
        days = get_distinct_dates(incoming_df, "visit_time")
        new_df = find_new_rows(incoming_df, self.visits, days, "visit_time")
        pending_days = {day.toordinal() for day in days}
        # Include visits that an interrupted batch stored but did not aggregate.
        if self.totals.note("batch", 0) < self.visits.note("batch", 0):
            pending_days.update(self.visits.note("uncounted_days"))
        batch_df = new_df.withColumn("batch", lit(batch_id))
        self.visits.append(
            batch_df, batch=batch_id, uncounted_days=sorted(pending_days)
        )

    def _update_totals(self, batch_id: int, is_resumed: bool) -> None:
        is_new = f"batch > {self.totals.note('batch', 0)}"
        days = list(map(date.fromordinal, self.visits.note("uncounted_days")))
        deltas_df = (
            read_rows_for_dates(self.visits, days, "visit_time")
            .groupBy(*VARIANT_KEYS, to_date("visit_time").alias("day"))
            .agg(
                expr(f"count(IF({is_new}, bikeid, NULL)) AS added"),
                expr(f"bool_and({is_new}) AS is_new_day"),
            )
            .selectExpr(
                *VARIANT_KEYS,
                "added AS total_trip_activities",
                "BIGINT(is_new_day) AS active_days_count",
                "day AS first_activity_date",
                "day AS last_activity_date",
                "added AS added_by_last_batch",
            )
        )
        if self.totals.exists():
            previously_added = col("added_by_last_batch") if is_resumed else lit(0)
            deltas_df = deltas_df.unionByName(
                self.totals.read().withColumn("added_by_last_batch", previously_added)
            )
        totals_df = deltas_df.groupBy(*VARIANT_KEYS).agg(
            F.sum("total_trip_activities").alias("total_trip_activities"),
            F.sum("active_days_count").alias("active_days_count"),
            F.min("first_activity_date").alias("first_activity_date"),
            F.max("last_activity_date").alias("last_activity_date"),
            F.sum("added_by_last_batch").alias("added_by_last_batch"),
        )
        self.totals.replace(totals_df, batch=batch_id)
