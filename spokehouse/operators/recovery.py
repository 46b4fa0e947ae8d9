"""Recover the trips that staging drops when a filename implies the wrong layout."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from spokehouse.operators.audits import audit_file_layouts
from spokehouse.operators.payloads import (
    FILENAME_BY_LAYOUT,
    matches_layout,
    has_valid_timestamps,
)
from spokehouse.operators.staging import stage_records, parse_records
from spokehouse.operators.tuning import repartition_small_input
from spokehouse.sources.workspace import materialize


def _find_misnamed_files(raw: DataFrame) -> DataFrame:
    return materialize(
        audit_file_layouts(repartition_small_input(raw))
        .filter("lost_trips > 0")
        .select("filename", "best_layout")
    )


def _parse_with_layout_fallback(raw: DataFrame) -> DataFrame:
    """Parse each row with the layout its filename implies, or with ``best_layout`` if only that matches."""
    best_layout = col("best_layout")
    matches_best_layout = coalesce(
        *(
            when(best_layout == layout, matches_layout(layout))
            for layout in FILENAME_BY_LAYOUT
        )
    )
    filename_overrides = (
        when(col("recovered_as") == layout, name)
        for layout, name in FILENAME_BY_LAYOUT.items()
    )
    layout_columns = {
        "recovered_as": when(
            best_layout.isNotNull() & matches_best_layout & ~has_valid_timestamps(),
            best_layout,
        ),
        "read_as": coalesce(*filename_overrides, "filename"),
    }
    return parse_records(raw, "read_as", layout_columns).drop("best_layout", "read_as")


def parse_records_with_recovery(raw: DataFrame) -> DataFrame:
    """Parse every raw row into a typed record. ``recovered_as`` holds the layout of recovered rows.

    A file's best layout is the one that matches most of its rows, so ``raw`` must contain whole files.
    """
    return _parse_with_layout_fallback(
        repartition_small_input(raw).join(_find_misnamed_files(raw), "filename", "left")
    )


def recover_trips(raw: DataFrame, as_of: date) -> DataFrame:
    """Stage only the recovered trips. Rider attributes are still derived using the original filename."""
    misnamed_file_rows = raw.join(_find_misnamed_files(raw), "filename")
    return stage_records(
        _parse_with_layout_fallback(misnamed_file_rows).filter(
            "recovered_as IS NOT NULL"
        ),
        as_of,
    )
