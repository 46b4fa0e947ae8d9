"""Data quality audits for the feeds: rows rejected before the fact table, and source file profiling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    map_entries,
    row_number,
    when,
)

from spokehouse.functions.clock import seconds_between
from spokehouse.functions.ratios import percent
from spokehouse.functions.rules import case_when
from spokehouse.functions.values import NUMBER_PATTERN, read_slash_time, read_time
from spokehouse.operators import payloads
from spokehouse.operators.facts import MAX_TRIP_SECONDS, MIN_TRIP_SECONDS, with_duration
from spokehouse.operators.payloads import (
    TIMESTAMP_FIELDS,
    filename_contains_year,
    with_payload_columns,
)
from spokehouse.operators.sequences import next_value, scan_by_key

ACCEPTED = "accepted"
# Rejection rules for raw rows, in evaluation order.
STAGING_REJECTION_RULES = [
    ("raw_data IS NULL", "null_payload"),
    ("NOT is_object", "not_an_object"),
    ("starttime IS NULL", "bad_starttime"),
    ("stoptime IS NULL", "bad_stoptime"),
]
LOST_IN_FACTS = [
    ("starttime > stoptime", "reversed_times"),
    ("start_station_id IS NULL", "no_start_station"),
    ("end_station_id IS NULL", "no_end_station"),
    (f"duration_seconds < {MIN_TRIP_SECONDS}", "too_short"),
    (f"duration_seconds > {MAX_TRIP_SECONDS}", "too_long"),
]

VALUE_TYPES = ("empty", "time", "number", "nested", "text")
PROFILED_FIELDS = (
    "start_station_id",
    "start_station_name",
    "end_station_id",
    "end_station_name",
    "bikeid",
    "usertype",
    "birth_year",
    "gender",
)
FILE_LOAD_KEYS = ("filename", "load_id")

_QUOTE_BEFORE_BRACKET_PATTERN = r'"(?=[{\[]|\\u00[57][bB])'


def with_rejection_reason(typed_df: DataFrame) -> DataFrame:
    """Add ``reason`` (``accepted`` or a rejection reason) to raw rows with typed timestamps and station ids.

    Only rejected rows keep their ``raw_data``.
    """
    return (
        with_duration(typed_df)
        .withColumn(
            "reason", case_when(STAGING_REJECTION_RULES + LOST_IN_FACTS, ACCEPTED)
        )
        .withColumn("raw_data", when(col("reason") != ACCEPTED, col("raw_data")))
    )


def rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows rejected by :func:`with_rejection_reason`, with the pipeline stage that drops them."""
    staging_reasons = ", ".join(repr(reason) for _, reason in STAGING_REJECTION_RULES)
    return validated_df.filter(col("reason") != ACCEPTED).selectExpr(
        "filename",
        "file_row_number",
        "load_id",
        "reason",
        f"IF(reason IN ({staging_reasons}), 'staging', 'facts') AS lost_at",
        "raw_data",
    )


def summarize_quality_by_file(staged: DataFrame) -> DataFrame:
    """Count each file's staged trips by quality tier and compute the percentage of high-quality rows."""
    tier_counts = (
        expr(
            f"count_if(data_quality_tier = '{tier} Quality') AS {tier.lower()}_quality_rows"
        )
        for tier in ("High", "Medium", "Low")
    )
    return (
        staged.groupBy("filename")
        .agg(count("*").alias("staged_rows"), *tier_counts)
        .withColumn("pct_high_quality", percent("high_quality_rows", "staged_rows"))
    )


def find_orphan_stations(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the start and end station ids in ``trips`` with no matching ``station_id`` in ``stations``."""
    return (
        trips.selectExpr(
            "stack(2, 'start', start_station_id, 'end', end_station_id) AS (side, station_id)",
            "starttime",
        )
        .groupBy("side", "station_id")
        .agg(
            count("*").alias("trip_count"),
            F.min("starttime").alias("first_starttime"),
            F.max("starttime").alias("last_starttime"),
        )
        .join(stations.select("station_id").distinct(), "station_id", "left_anti")
        .select("side", "station_id", "trip_count", "first_starttime", "last_starttime")
    )


def _nested_flags() -> Column:
    """Flag each payload value that is a JSON object or array. Return null if no value looks like one."""
    # Parsed as text, nested JSON is indistinguishable from a string that starts with a brace or bracket.
    # Only payloads with such values are reparsed, after prefixing the actual strings with a letter.
    starts_with_bracket = "value -> left(value, 1) IN ('{', '[')"
    prefixed_json = (
        f"""regexp_replace(raw_data, r'{_QUOTE_BEFORE_BRACKET_PATTERN}', '"x')"""
    )
    reparsed_values = f"map_values(from_json({prefixed_json}, 'MAP<STRING, STRING>'))"
    return expr(
        f"IF(exists(map_values(payload), {starts_with_bracket}), transform({reparsed_values}, {starts_with_bracket}), NULL)"
    )


def _infer_value_type() -> Column:
    return (
        when(expr("value IS NULL OR trim(value) = ''"), "empty")
        .when(col("value").rlike(NUMBER_PATTERN), "number")
        .when(
            coalesce(read_time("value"), read_slash_time("value")).isNotNull(), "time"
        )
        .when(expr("get(nested, position)"), "nested")
        .otherwise("text")
    )


def profile_payload_keys(raw_df: DataFrame) -> DataFrame:
    """Count the occurrences and value types of each top-level payload key per file."""
    keys = "map_keys(payload)"
    json_objects = with_payload_columns(
        raw_df.select("filename", "raw_data"),
        {
            "entries": map_entries("payload"),
            "nested": _nested_flags(),
            "repeats": expr(
                f"IF(size(array_distinct({keys})) < size(payload), {keys}, NULL)"
            ),
        },
    ).filter("is_object")
    # Append a null sentinel entry to each object to count the objects per file in the same pass.
    entries = (
        json_objects.selectExpr(
            "*", "posexplode(array_append(entries, NULL)) AS (position, entry)"
        )
        .selectExpr("*", "entry.key AS payload_key", "entry.value")
        .filter(
            """repeats IS NULL OR payload_key IS NULL
               OR position = size(repeats) - array_position(reverse(repeats), payload_key)"""
        )
    )
    object_count = expr("max(IF(payload_key IS NULL, present_rows, 0))")
    return (
        entries.groupBy("filename", "payload_key", _infer_value_type().alias("kind"))
        .count()
        .groupBy("filename", "payload_key")
        .agg(
            F.sum("count").alias("present_rows"),
            *(
                expr(f"sum(IF(kind = '{value_type}', count, 0)) AS {value_type}_rows")
                for value_type in VALUE_TYPES
            ),
        )
        .withColumn("objects", object_count.over(Window.partitionBy("filename")))
        .filter("payload_key IS NOT NULL")
        .selectExpr(
            "filename",
            "payload_key",
            "present_rows",
            "objects - present_rows AS absent_rows",
            *(f"{value_type}_rows" for value_type in VALUE_TYPES),
        )
    )


def audit_file_layouts(raw_df: DataFrame) -> DataFrame:
    """Compare the layout implied by each file's name with the layout that matches the most rows.

    A row matches a layout when both of its timestamps parse under it. ``lost_trips`` counts the rows that
    match the best layout but not the filename's layout, which staging drops.
    """
    layouts = list(payloads.FILENAME_BY_LAYOUT)
    layout_matches = {name: payloads.matches_layout(name) for name in layouts}
    filename_layout = (
        when(filename_contains_year(payloads.SLASH_LAYOUT_YEARS), "slash")
        .when(filename_contains_year(payloads.SHIFTED_LAYOUT_YEARS), "shifted")
        .otherwise("plain")
    )
    matches_by_layout, lost_by_layout = (
        "map({})".format(", ".join(f"'{name}', {prefix}{name}" for name in layouts))
        for prefix in ("", "lost_")
    )
    detected_layout = case_when(
        ((f"{name} = best_rows AND {name} > 0", name) for name in layouts), "unknown"
    )
    is_correctly_named = expr("named_rows = best_rows AND named_rows > 0")
    return (
        with_payload_columns(
            raw_df.select("filename", "raw_data"),
            layout_matches,
            payloads.get_payload_keys(*TIMESTAMP_FIELDS),
        )
        .withColumn("named_layout", filename_layout)
        .withColumn("fits_name", expr(f"{matches_by_layout}[named_layout]"))
        .groupBy("filename", "named_layout")
        .agg(
            count("*").alias("total_rows"),
            count_if("fits_name").alias("named_rows"),
            *(count_if(name).alias(name) for name in layouts),
            *(
                expr(f"count_if({name} AND NOT fits_name) AS lost_{name}")
                for name in layouts
            ),
        )
        .withColumn("best_rows", greatest(*layouts))
        .withColumn(
            "best_layout",
            when(is_correctly_named, col("named_layout")).otherwise(detected_layout),
        )
        .selectExpr(
            "filename",
            "total_rows",
            "named_layout",
            "named_rows",
            "best_layout",
            "best_rows",
            "best_layout <> named_layout AS misnamed",
            f"coalesce({lost_by_layout}[best_layout], 0) AS lost_trips",
        )
    )


def summarize_file_loads(raw_df: DataFrame) -> DataFrame:
    """Summarize row counts, duplicate rows, row number gaps and ingestion delay per file and load."""
    row_numbers = raw_df.select(*FILE_LOAD_KEYS, "file_row_number")
    next_number = next_value(col("file_row_number"))
    gaps = (
        scan_by_key(
            row_numbers,
            FILE_LOAD_KEYS,
            ["file_row_number"],
            {"next_number": next_number},
        )
        .withColumn("gap", expr("coalesce(next_number - file_row_number - 1, 0)"))
        .groupBy(*FILE_LOAD_KEYS)
        .agg(
            count("*").alias("distinct_rows"),
            F.sum("gap").alias("missing_rows"),
            expr("count_if(gap > 0) AS gap_count"),
            F.max("gap").alias("longest_gap"),
        )
    )
    totals = raw_df.groupBy(*FILE_LOAD_KEYS).agg(
        count("*").alias("row_count"),
        expr("count_if(raw_data IS NULL) AS null_payloads"),
        F.min("loaded_at").alias("loaded_at"),
        F.max("file_modified_time").alias("modified_at"),
    )
    load_order_window = Window.partitionBy("filename").orderBy("loaded_at", "load_id")
    return totals.join(gaps, list(FILE_LOAD_KEYS)).select(
        *FILE_LOAD_KEYS,
        row_number().over(load_order_window).alias("load_number"),
        "loaded_at",
        seconds_between("modified_at", "loaded_at").alias("delay_seconds"),
        "row_count",
        "null_payloads",
        expr("row_count - distinct_rows AS repeated_rows"),
        "missing_rows",
        "gap_count",
        "longest_gap",
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Compute null, blank and distinct counts and the mode per field and start year (0 if unknown)."""
    stack_args = ", ".join(f"'{name}', STRING({name})" for name in PROFILED_FIELDS)
    return (
        records.selectExpr(
            "coalesce(year(starttime), 0) AS trip_year",
            f"stack({len(PROFILED_FIELDS)}, {stack_args}) AS (column_name, value)",
        )
        .groupBy("trip_year", "column_name", "value")
        .count()
        .groupBy("trip_year", "column_name")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(IF(value IS NULL, count, 0)) AS null_count"),
            expr("sum(IF(trim(value) = '', count, 0)) AS blank_count"),
            expr("count(value) AS distinct_count"),
            expr(
                "min(IF(value IS NULL, NULL, struct(-count AS rarity, value))) AS top"
            ),
        )
        .selectExpr(
            "* EXCEPT (top)",
            "top.value AS top_value",
            "coalesce(-top.rarity, 0) AS top_count",
        )
    )
