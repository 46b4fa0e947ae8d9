"""Parse raw JSON payloads and extract trip fields according to each source file's layout."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat, expr, from_json, lit, when

from spokehouse.functions.values import (
    read_number,
    read_slash_time,
    read_text,
    read_time,
)
from spokehouse.operators.tuning import with_optimizer_barrier

# Years that indicate a non-standard layout when they appear in a file name.
SLASH_LAYOUT_YEARS = (2015,)
EARLY_SHIFTED_LAYOUT_YEARS = (2022, 2023, 2024)
LATE_SHIFTED_LAYOUT_YEARS = (2025,)
SHIFTED_LAYOUT_YEARS = EARLY_SHIFTED_LAYOUT_YEARS + LATE_SHIFTED_LAYOUT_YEARS
# A representative file name for each layout that matches only that layout.
FILENAME_BY_LAYOUT = {"plain": "", "shifted": "2022", "slash": "2015"}

FieldParser = Callable[[str], Column]


def filename_contains_year(years: Sequence[int], name: str = "filename") -> Column:
    """Check whether the file name expression ``name`` contains any of ``years``."""
    return expr(" OR ".join(f"contains({name}, '{year}')" for year in years))


def parse_first_valid(parser: FieldParser, keys: Sequence[str]) -> Column:
    """Apply ``parser`` to the payload's ``keys`` in order and return the first non-null result."""
    return coalesce(*(parser(f"payload.{key}") for key in keys))


@dataclass(frozen=True)
class FieldMapping:
    """Source mapping for a trip field: default ``keys``, with per-year overrides in ``moved``.

    A file name can contain several years; the first matching entry in ``moved`` takes precedence.
    """

    read: FieldParser
    keys: Sequence[str]
    moved: Mapping[tuple[int, ...], Sequence[str]] = field(default_factory=dict)

    def column(self, name: str = "filename") -> Column:
        value = parse_first_valid(self.read, self.keys)
        for years, keys in reversed(self.moved.items()):
            parser = read_slash_time if years == SLASH_LAYOUT_YEARS else self.read
            value = when(
                filename_contains_year(years, name), parse_first_valid(parser, keys)
            ).otherwise(value)
        return value


# Payload keys for each trip field. Files from 2022-2025 were loaded with an outdated header, so
# their values are stored under the keys of other fields.
FIELD_MAPPINGS = {
    "starttime": FieldMapping(
        read_time,
        ["started_at", "starttime", "col2"],
        {SLASH_LAYOUT_YEARS: ["starttime"], SHIFTED_LAYOUT_YEARS: ["stoptime"]},
    ),
    "stoptime": FieldMapping(
        read_time,
        ["ended_at", "stoptime", "col3"],
        {SLASH_LAYOUT_YEARS: ["stoptime"], SHIFTED_LAYOUT_YEARS: ["start_station_id"]},
    ),
    "start_station_id": FieldMapping(
        read_text,
        ["start_station_id", "col4"],
        {SHIFTED_LAYOUT_YEARS: ["start_station_latitude"]},
    ),
    "start_station_name": FieldMapping(
        read_text,
        ["start_station_name", "col5"],
        {LATE_SHIFTED_LAYOUT_YEARS: ["start_station_longitude", "col5"]},
    ),
    "start_latitude": FieldMapping(
        read_number,
        ["start_lat", "start_station_latitude", "start_latitude", "col6"],
        {SHIFTED_LAYOUT_YEARS: ["end_station_name"]},
    ),
    "start_longitude": FieldMapping(
        read_number,
        ["start_lng", "start_station_longitude", "start_longitude", "col7"],
        {SHIFTED_LAYOUT_YEARS: ["bikeid"]},
    ),
    "end_station_id": FieldMapping(
        read_text,
        ["end_station_id", "col8"],
        {LATE_SHIFTED_LAYOUT_YEARS: ["end_station_longitude", "col8"]},
    ),
    "end_station_name": FieldMapping(
        read_text,
        ["end_station_name", "col9"],
        {
            EARLY_SHIFTED_LAYOUT_YEARS: ["end_station_latitude"],
            LATE_SHIFTED_LAYOUT_YEARS: ["start_station_name", "col9"],
        },
    ),
    "end_latitude": FieldMapping(
        read_number,
        ["end_lat", "end_station_latitude", "end_latitude", "col10"],
        {
            EARLY_SHIFTED_LAYOUT_YEARS: ["end_station_longitude"],
            LATE_SHIFTED_LAYOUT_YEARS: ["end_station_latitude"],
        },
    ),
    "end_longitude": FieldMapping(
        read_number,
        ["end_lng", "end_station_longitude", "end_longitude", "col11"],
        {
            EARLY_SHIFTED_LAYOUT_YEARS: ["end_station_latitude"],
            LATE_SHIFTED_LAYOUT_YEARS: ["end_station_id"],
        },
    ),
    "bikeid": FieldMapping(
        read_text, ["bikeid", "col12"], {SHIFTED_LAYOUT_YEARS: ["tripduration"]}
    ),
}
TIMESTAMP_FIELDS = ("starttime", "stoptime")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_UNQUOTED_DECIMAL_PATTERN = r'"\s*+:\s*+-?\d++[.eE]'
# Skips string literals, so it only matches numbers that are the value of a key.
_NEXT_UNQUOTED_DECIMAL_PATTERN = (
    r'\G((?:[^":]++|"(?:[^"\\]++|\\.)*+"|:(?!\s*+-?\d++[.eE]))*+:\s*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)"
)
# Matches a bracket or the text between two brackets, ignoring brackets inside string literals.
_JSON_SEGMENT_PATTERN = r'(?s)(?:[^"{}\[\]]++|"(?:[^"\\]++|\\.?)*+"?)++|.'
_NESTED_VALUE_PATTERN = r":\s*+[{\[]"
# Generated randomly in each process so that it does not collide with payload content.
_SENTINEL = f"seal{token_hex(8)}"


def get_payload_keys(*fields: str) -> set[str]:
    """Return all payload keys that map to any of ``fields`` in any layout."""
    key_lists = (
        keys
        for name in fields
        for keys in (FIELD_MAPPINGS[name].keys, *FIELD_MAPPINGS[name].moved.values())
    )
    return {key for keys in key_lists for key in keys}


def _quote_decimals(json_col: str) -> Column:
    """Quote top-level decimal values so that parsing preserves their exact text.

    Spark would otherwise read the station id ``41207.10`` as ``41207.1``, a different station.
    """
    # Substring checks are much cheaper than a regex. They skip the typical payload, which is
    # compact JSON with only string values.
    prechecks = [f"""contains(replace({json_col}, '":"'), '":')"""]
    prechecks += [f"contains({json_col}, '{whitespace}:')" for whitespace in " \t\n\r"]

    def build_quote_sql(text_expr: str) -> str:
        return f"""regexp_replace({text_expr}, r'{_NEXT_UNQUOTED_DECIMAL_PATTERN}', '$1"$2"')"""

    # Nested values are read as JSON text, so the numbers inside them must stay unchanged.
    quote_top_level_sql = f"""aggregate(
        regexp_extract_all({json_col}, r'{_JSON_SEGMENT_PATTERN}', 0),
        struct(0 AS depth, '' AS text),
        (done, stretch) -> struct(
            done.depth + INT(stretch IN ('{{', '[')) - INT(stretch IN ('}}', ']')) AS depth,
            concat(done.text, IF(done.depth = 1, {build_quote_sql("stretch")}, stretch)) AS text),
        done -> done.text)"""
    return expr(
        f"""IF(({" OR ".join(prechecks)}) AND {json_col} RLIKE r'{_UNQUOTED_DECIMAL_PATTERN}',
               IF({json_col} RLIKE r'{_NESTED_VALUE_PATTERN}', {quote_top_level_sql}, {build_quote_sql(json_col)}),
               {json_col})"""
    )


def with_payload_columns(
    raw_df: DataFrame,
    columns: Mapping[str, Column],
    keys: Collection[str] | None = None,
    prerequisite_columns: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add ``is_object`` and ``columns``, which are expressions over the parsed ``payload``.

    The payload is null unless ``raw_data`` is exactly one complete JSON object. It is a struct with
    a string field for each of ``keys``, or a map of all entries if no keys are given. Each row is
    parsed once regardless of downstream operations; drop unneeded columns beforehand to keep rows
    narrow. ``prerequisite_columns`` are added first, in order, so later columns can reference them.
    """
    payload_schema = "MAP<STRING, STRING>"
    if keys:
        payload_schema = (
            f"STRUCT<{', '.join(f'{key}: STRING' for key in sorted(keys))}>"
        )
    # The parser ignores trailing content after a top-level value. To detect it, wrap the payload in
    # an array and require a sentinel to be the second and last element.
    key = min(keys or ["key"])
    prefix = lit(f'{{"{_SENTINEL}":[')
    suffix = lit(f',{{"{key}":"{_SENTINEL}"}}]}}')
    wrapped_json = concat(prefix, _quote_decimals("raw_data"), suffix)
    parsed = from_json(
        wrapped_json,
        f"{_SENTINEL} ARRAY<{payload_schema}>, broken STRING",
        _STRICT_JSON_OPTIONS,
    )
    items = f"parsed.{_SENTINEL}"
    is_well_formed = f"parsed.broken IS NULL AND size({items}) = 2 AND {items}[1].{key} = '{_SENTINEL}'"
    payload = expr(f"IF({is_well_formed}, {items}[0], NULL)")
    df = raw_df.withColumn("parsed", parsed).withColumn("payload", payload)
    for name, column in (prerequisite_columns or {}).items():
        df = df.withColumn(name, column)
    # The lambda disables whole-stage code generation for this projection. Each column then gets its
    # own Java method, instead of sharing one that is too large for the JVM to JIT-compile.
    is_object = expr("exists(array(payload), item -> item IS NOT NULL)")
    return with_optimizer_barrier(
        df.withColumns({"is_object": is_object, **columns}).drop("parsed", "payload")
    )


def build_field_columns(*fields: str, name: str = "filename") -> dict[str, Column]:
    """Build a column per trip field, using the layout implied by the file name expression ``name``."""
    return {
        field_name: FIELD_MAPPINGS[field_name].column(name) for field_name in fields
    }


def has_valid_timestamps(name: str = "filename") -> Column:
    start, stop = build_field_columns(*TIMESTAMP_FIELDS, name=name).values()
    return start.isNotNull() & stop.isNotNull()


def matches_layout(layout: str) -> Column:
    """Check whether both payload timestamps parse under ``layout``, regardless of the file name."""
    return has_valid_timestamps(repr(FILENAME_BY_LAYOUT[layout]))


def with_trip_fields(raw_df: DataFrame, *fields: str) -> DataFrame:
    """Add the given trip fields to every raw row. Missing or unparseable values are null."""
    return with_payload_columns(
        raw_df, build_field_columns(*fields), get_payload_keys(*fields)
    )
