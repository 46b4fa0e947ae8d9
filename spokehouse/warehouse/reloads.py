"""Apply reloaded rows to stored trips and published totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, year

from spokehouse.functions.rules import case_when
from spokehouse.operators import versions
from spokehouse.operators.facts import (
    IS_VALID_TRIP,
    MONTH_KEYS,
    ROUTE_KEYS,
    with_duration,
    with_month_keys,
)
from spokehouse.operators.versions import (
    VERSION_ORDER,
    ROUTE_MONTH_KEYS,
    SOURCE_ROW_KEYS,
)
from spokehouse.sources.arrivals import (
    compute_high_water_marks,
    filter_unprocessed_rows,
)
from spokehouse.sources.feeds import ROW_KEYS
from spokehouse.sources.tables import Table
from spokehouse.sources.workspace import materialize

OUTCOME_RULES = [("NOT in_first_load", "inserted"), ("is_reload", "updated")]


class TripStore:
    """Stores the latest version of each source row, partitioned by trip start month.

    A version that is not a valid trip, such as a voided one, is kept as a tombstone. It hides the
    row and prevents a late-arriving older version from restoring it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = Table(spark, f"{folder}/trip_versions", partition_by=MONTH_KEYS)

    def initialise(self, records: DataFrame) -> None:
        latest_df = versions.get_latest_versions(records, is_reload=False)
        self.table.replace(
            with_month_keys(latest_df).withColumn("in_first_load", lit(True))
        )

    def merge(self, reloads: DataFrame) -> set[str]:
        """Atomically upsert newer versions and return the rewritten month partitions."""
        stored_df = self.table.read().select(
            *SOURCE_ROW_KEYS, *VERSION_ORDER, *MONTH_KEYS, "in_first_load"
        )
        return self.apply(
            materialize(
                versions.find_version_changes(stored_df, with_month_keys(reloads))
            )
        )

    def apply(self, changes_df: DataFrame) -> set[str]:
        """Upsert the new version from each change. This operation is idempotent."""
        new_df = changes_df.selectExpr(
            "new.*", "coalesce(old.in_first_load, false) AS in_first_load"
        )
        old_df = changes_df.filter("old IS NOT NULL").select("old.*")
        months = self.table.partitions_of(
            new_df.select(*MONTH_KEYS).union(old_df.select(*MONTH_KEYS))
        )
        if months:
            unchanged_df = self.table.read(months).join(
                changes_df.select(*SOURCE_ROW_KEYS), SOURCE_ROW_KEYS, "anti"
            )
            self.table.replace_partitions(months, unchanged_df.unionByName(new_df))
        return months

    def trips(self) -> DataFrame:
        """Return the latest versions that are valid trips, each with its merge ``outcome``."""
        valid_df = with_duration(self.table.read()).filter(IS_VALID_TRIP)
        return valid_df.withColumn("outcome", case_when(OUTCOME_RULES, "kept"))


class RouteTotals:
    """Published ``trips`` and ``seconds`` per month and route, with a log of their ``restatements``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.totals = Table(spark, f"{folder}/route_totals", partition_by=["trip_year"])
        self.restatements = Table(
            spark,
            f"{folder}/route_restatements",
            partition_by=["restatement"],
            rebalance=False,
        )

    def publish(self, latest_df: DataFrame) -> None:
        """Overwrite the totals with the aggregates of the versions in ``latest_df``."""
        self.totals.replace(
            self._with_year(versions.aggregate_route_month_totals(latest_df))
        )

    def restate(self, changes_df: DataFrame, number: int) -> DataFrame:
        """Apply version changes to the totals and return the before and after values.

        Restatement numbers increase from 1. Replaying a restatement only returns its existing report.
        """
        log_partitions = [self.restatements.partition(number)]
        if self.totals.note("restatement", 0) < number:
            deltas_df = materialize(
                self._with_year(versions.compute_route_month_deltas(changes_df))
            )
            years = self.totals.partitions_of(deltas_df)
            published_df = self.totals.read(years)
            report_df = self._before_and_after(published_df, deltas_df)
            self.restatements.replace_partitions(
                log_partitions, report_df.withColumn("restatement", lit(number))
            )

            restated_df = self.restatements.read(log_partitions).selectExpr(
                *ROUTE_MONTH_KEYS, "trips_after AS trips", "seconds_after AS seconds"
            )
            unchanged_df = published_df.join(restated_df, ROUTE_MONTH_KEYS, "anti")
            corrected_df = unchanged_df.unionByName(
                self._with_year(restated_df.filter("trips > 0"))
            )
            self.totals.replace_partitions(years, corrected_df, restatement=number)
        return self.report(number)

    def report(self, number: int) -> DataFrame:
        return self.restatements.read([self.restatements.partition(number)]).drop(
            "restatement"
        )

    @staticmethod
    def _with_year(totals_df: DataFrame) -> DataFrame:
        return totals_df.withColumn("trip_year", year("month_start"))

    @staticmethod
    def _before_and_after(published_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
        before_df = published_df.selectExpr(
            *ROUTE_MONTH_KEYS, "trips AS trips_before", "seconds AS seconds_before"
        )
        return (
            deltas_df.join(before_df, ROUTE_MONTH_KEYS, "left")
            .fillna(0)
            .selectExpr(
                *ROUTE_MONTH_KEYS,
                "trips_before",
                "trips_before + trips AS trips_after",
                "seconds_before",
                "seconds_before + seconds AS seconds_after",
            )
        )


class RestatementProcessor:
    """Syncs :class:`RouteTotals` with two append-only feeds by tracking the versions already counted.

    Version changes are persisted before they are applied, so an interrupted restatement resumes
    from the same rows, regardless of what has arrived since.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.published = RouteTotals(spark, folder)
        self._counted = TripStore(spark, f"{folder}/counted")
        self._replaced = Table(spark, f"{folder}/counted/replacements")
        self._ledger = Table(spark, f"{folder}/counted/loads")

    def update(self, records: DataFrame, reloads: DataFrame) -> DataFrame:
        """Apply all new rows to the totals and return the latest restatement report.

        The first update computes the baseline totals from ``records`` only.
        """
        required_columns = (
            *ROW_KEYS,
            "loaded_at",
            "starttime",
            "stoptime",
            *ROUTE_KEYS,
        )
        records = records.select(*required_columns)
        reloads = reloads.select(*required_columns)
        if not self._ledger.exists():
            self._counted.initialise(records)
            self.published.publish(self._counted.table.read())
            self._ledger.append(compute_high_water_marks(records), restatement=0)
            records = records.limit(0)
        else:
            records = materialize(filter_unprocessed_rows(records, self._ledger.read()))
        number = self._replaced.note("restatement", 0)
        if number > self._ledger.note("restatement"):
            self._finish(number, records.limit(0))

        stored_df = self._counted.table.read()
        changes_df = materialize(
            versions.find_version_changes(
                stored_df, with_month_keys(reloads), with_month_keys(records)
            )
        )
        if not number or not changes_df.isEmpty():
            number += 1
            self._replaced.replace(changes_df, restatement=number)
            self._finish(number, records)
        return self.published.report(number)

    def _finish(self, number: int, records: DataFrame) -> None:
        self.published.restate(self._replaced.read(), number)
        self._counted.apply(self._replaced.read())
        self._ledger.append(compute_high_water_marks(records), restatement=number)
