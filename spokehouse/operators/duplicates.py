"""Detect and remove duplicate trips caused by retries, reloads or copied files."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from spokehouse.functions.clock import epoch_seconds
from spokehouse.functions.rules import case_when
from spokehouse.operators.facts import trip_id
from spokehouse.operators.rides import RIDE_KEYS
from spokehouse.sources.workspace import materialize

LOAD_ORDER = ("loaded_at", "filename", "file_row_number", "load_id")
DUPLICATE_CAUSE_RULES = [("files > 1", "copied_file"), ("loads > 1", "reloaded_file")]


class DeduplicationResult(NamedTuple):
    kept: DataFrame
    dropped: DataFrame


def _flag_duplicate_candidates(
    df: DataFrame, keys: Sequence[Column | str]
) -> DataFrame:
    """Add ``is_suspect``: true for possible duplicates on ``keys``, null for rows known to be unique.

    Duplicates are rare, so counting 64-bit key hashes finds them without grouping full rows.
    """
    hashed = df.withColumn("fingerprint", xxhash64(*keys))
    duplicate_hashes = materialize(
        hashed.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    flags = duplicate_hashes.withColumn("is_suspect", lit(True))
    return hashed.join(flags, "fingerprint", "left").drop("fingerprint")


def first_deliveries(records: DataFrame) -> DeduplicationResult:
    """Deduplicate records that have both timestamps, keeping the first-loaded record of each trip.

    Records are duplicates when bike, timestamps and stations match, treating nulls as equal. Kept rows
    include the trip's ``copies`` and ``files`` counts. All records go through one join; only the few
    duplicate candidates are shuffled after it.
    """
    valid_records = records.filter("starttime IS NOT NULL AND stoptime IS NOT NULL")
    # A row id breaks ties between identical candidates. It is materialized immediately to keep it stable.
    row_id = when(col("is_suspect"), monotonically_increasing_id())
    flagged = materialize(
        _flag_duplicate_candidates(valid_records, RIDE_KEYS).withColumn(
            "serial", row_id
        ),
        "is_suspect",
    )
    unique_records = flagged.filter("is_suspect IS NULL").select(*valid_records.columns)
    candidates = flagged.filter("is_suspect").drop("is_suspect")
    first_occurrences = (
        candidates.groupBy(*RIDE_KEYS, "filename")
        .agg(
            F.min(struct(*LOAD_ORDER, "serial")).alias("first"),
            count("*").alias("copies"),
        )
        .groupBy(*RIDE_KEYS)
        .agg(
            expr("min(first).serial AS serial"),
            F.sum("copies").alias("copies"),
            count("*").alias("files"),
        )
        .drop(*RIDE_KEYS)
    )
    candidates_with_counts = materialize(
        candidates.join(first_occurrences, "serial", "left").drop("serial")
    )
    unique_with_counts = unique_records.selectExpr("*", "1L AS copies", "1L AS files")
    return DeduplicationResult(
        kept=unique_with_counts.unionByName(
            candidates_with_counts.filter("copies IS NOT NULL")
        ),
        dropped=candidates_with_counts.filter("copies IS NULL").drop("copies", "files"),
    )


def find_duplicate_trip_ids(trips: DataFrame) -> DataFrame:
    """Return surrogate keys shared by more than one trip, with the likely cause."""
    # Prefilter on these components of the surrogate key, which are far cheaper to compute than the full key.
    key_parts = [
        epoch_seconds("starttime"),
        epoch_seconds("stoptime"),
        "file_row_number",
    ]
    candidates = _flag_duplicate_candidates(trips, key_parts).filter("is_suspect")
    return (
        candidates.groupBy(trip_id().alias("trip_id"))
        .agg(
            count("*").alias("copies"),
            count_distinct("filename").alias("files"),
            count_distinct("load_id").alias("loads"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .filter("copies > 1")
        .withColumn("cause", case_when(DUPLICATE_CAUSE_RULES, "repeated_row"))
    )
