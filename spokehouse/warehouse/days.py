"""Deduplicate a batch against a month-partitioned table, comparing only rows on the batch's dates."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, lit

from spokehouse.sources.tables import Table


def get_distinct_dates(df: DataFrame, *timestamp_cols: str) -> set[date]:
    """Collect the distinct dates in ``timestamp_cols``. The result is bounded by the date range, not row count."""
    date_exprs = ", ".join(f"DATE({timestamp_col})" for timestamp_col in timestamp_cols)
    return {
        day
        for (day,) in df.selectExpr(f"explode(array({date_exprs}))")
        .distinct()
        .collect()
    }


def get_month_partitions(table: Table, dates: Collection[date]) -> set[str]:
    return {table.partition(day.year, day.month) for day in dates}


def read_rows_for_dates(
    table: Table, dates: Collection[date], timestamp_col: str
) -> DataFrame:
    """Read rows whose ``timestamp_col`` falls on ``dates``. The table must be partitioned by that column's month."""
    epoch_days = (
        ", ".join(str((day - date(1970, 1, 1)).days) for day in dates) or "NULL"
    )
    return table.read(get_month_partitions(table, dates)).filter(
        f"unix_date(DATE({timestamp_col})) IN ({epoch_days})"
    )


def find_new_rows(
    df: DataFrame, table: Table, dates: Collection[date], timestamp_col: str
) -> DataFrame:
    """Return the distinct rows of ``df`` that are not yet in the table. All rows must fall on ``dates``.

    The comparison is null-safe and uses the columns of ``df``. Unlike an anti join, this needs only one
    shuffle and deduplicates map-side before it.
    """
    if not table.exists():
        return df.distinct()
    return (
        df.withColumn("is_stored", lit(False))
        .union(
            read_rows_for_dates(table, dates, timestamp_col).select(
                *df.columns, lit(True)
            )
        )
        .groupBy(*df.columns)
        .agg(bool_or("is_stored").alias("is_stored"))
        .filter("NOT is_stored")
        .drop("is_stored")
    )
