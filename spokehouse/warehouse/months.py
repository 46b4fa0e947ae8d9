"""Refresh and read individual month partitions of the fact table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from spokehouse.functions.clock import start_of_day
from spokehouse.functions.rules import case_when
from spokehouse.operators.facts import MONTH_KEYS
from spokehouse.sources.tables import Table
from spokehouse.warehouse.models import facts_by_month, sort_latest_first

REFRESH_ACTION_RULES = [
    ("trips_before = 0", "created"),
    ("trips_before = trips_after", "untouched"),
]


def refresh_months(
    table: Table, records: DataFrame, loaded_since: date, as_of: date
) -> None:
    """Write the trips in ``records`` loaded on or after ``loaded_since`` to their month partitions.

    They replace any existing rows loaded since that date, so the refresh is idempotent.
    Only partitions containing such rows are rewritten; the others just have new files appended.
    """
    is_new = col("loaded_at") >= start_of_day(loaded_since)
    partitions_to_rewrite = table.partitions_of(table.read().filter(is_new))
    facts_df = facts_by_month(records.filter(is_new), as_of)
    if partitions_to_rewrite:
        facts_df = sort_latest_first(
            facts_df.unionByName(table.read(partitions_to_rewrite).filter(~is_new))
        )
    table.replace_partitions(partitions_to_rewrite, facts_df)


def build_refresh_report(table: Table, loaded_since: date) -> DataFrame:
    """Return each month's trip counts before and after the ``loaded_since`` refresh, and the action taken."""
    return (
        table.read()
        .groupBy(*MONTH_KEYS)
        .agg(
            count_if(col("loaded_at") < start_of_day(loaded_since)).alias(
                "trips_before"
            ),
            count("*").alias("trips_after"),
            F.sum("duration_seconds").alias("seconds_after"),
        )
        .withColumn("action", case_when(REFRESH_ACTION_RULES, "refreshed"))
    )


def read_facts_between(table: Table, start_date: date, end_date: date) -> DataFrame:
    """Read the trips that start between two dates, inclusive. Partitions for other months are pruned."""
    start_month, end_month = (
        day.year * 100 + day.month for day in (start_date, end_date)
    )
    return (
        table.read()
        .filter(expr("trip_year * 100 + trip_month").between(start_month, end_month))
        .filter(col("starttime") >= start_of_day(start_date))
        .filter(col("starttime") < start_of_day(end_date) + expr("INTERVAL 1 DAY"))
    )
