"""Versioning of source rows, which are keyed by file and row number and may be delivered many times."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, lit, row_number

from spokehouse.functions.clock import month_start
from spokehouse.operators.facts import (
    IS_VALID_TRIP,
    ROUTE_KEYS,
    filter_one_way_trips,
    with_duration,
)

SOURCE_ROW_KEYS = ["filename", "file_row_number"]
# The latest version sorts highest on these columns. Versions that tie are duplicates.
VERSION_ORDER = ("loaded_at", "load_id", "is_reload")
ROUTE_MONTH_KEYS = ["month_start", *ROUTE_KEYS]


def _latest(versions_df: DataFrame) -> DataFrame:
    # Spark keeps only the top row per key in each task before the shuffle, so duplicates do not cause skew.
    window = Window.partitionBy(*SOURCE_ROW_KEYS).orderBy(*map(desc, VERSION_ORDER))
    ranked_df = versions_df.withColumn("recency", row_number().over(window))
    return ranked_df.filter("recency = 1").drop("recency")


def get_latest_versions(df: DataFrame, is_reload: bool) -> DataFrame:
    """Return the latest version of each source row in one feed, with an ``is_reload`` column added."""
    return _latest(df.withColumn("is_reload", lit(is_reload)))


def find_version_changes(
    existing_df: DataFrame, reloads_df: DataFrame, records_df: DataFrame | None = None
) -> DataFrame:
    """Return the upserts from ``reloads_df`` and new ``records_df`` as ``new`` and ``old`` structs.

    ``existing_df`` holds the stored output of :func:`get_latest_versions`. ``old`` is null for inserts.
    """
    new_version_sql, old_version_sql = (
        ", ".join(f"{side}.{name}" for name in VERSION_ORDER) for side in ("new", "old")
    )
    incoming_df = reloads_df.withColumn("is_reload", lit(True))
    if records_df is not None:
        incoming_df = incoming_df.unionByName(
            records_df.withColumn("is_reload", lit(False))
        )
    # For small batches, the semi join finds the existing versions without shuffling the whole table.
    matched_df = existing_df.join(
        incoming_df.select(*SOURCE_ROW_KEYS).distinct(), SOURCE_ROW_KEYS, "semi"
    )
    return (
        _latest(incoming_df)
        .selectExpr(*SOURCE_ROW_KEYS, "struct(*) AS new")
        .join(
            matched_df.selectExpr(*SOURCE_ROW_KEYS, "struct(*) AS old"),
            SOURCE_ROW_KEYS,
            "left",
        )
        .filter(f"old IS NULL OR ({new_version_sql}) > ({old_version_sql})")
    )


def aggregate_route_month_totals(
    versions_df: DataFrame, weight: str = "1"
) -> DataFrame:
    """Sum ``trips`` and ``seconds`` per month and route, weighting each row by the SQL expression ``weight``."""
    return (
        filter_one_way_trips(with_duration(versions_df).filter(IS_VALID_TRIP))
        .groupBy(month_start("starttime").alias("month_start"), *ROUTE_KEYS)
        .agg(
            expr(f"sum({weight}) AS trips"),
            expr(f"sum({weight} * duration_seconds) AS seconds"),
        )
    )


def compute_route_month_deltas(changes_df: DataFrame) -> DataFrame:
    """Return the non-zero deltas to :func:`aggregate_route_month_totals` from :func:`find_version_changes`."""
    new_fields_sql, old_fields_sql = (
        ", ".join(f"{side}.{name}" for name in ("starttime", "stoptime", *ROUTE_KEYS))
        for side in ("new", "old")
    )
    signed_df = changes_df.selectExpr(
        f"inline(array(struct({new_fields_sql}, 1 AS sign), struct({old_fields_sql}, -1 AS sign)))"
    )
    return aggregate_route_month_totals(signed_df, "sign").filter(
        "trips <> 0 OR seconds <> 0"
    )
