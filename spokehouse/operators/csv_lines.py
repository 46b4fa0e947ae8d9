"""Parse the numbered lines of CSV trip files into JSON payloads.

Spark's CSV reader requires one schema for all files and does not expose line numbers. This parser
supports an optional header per file and preserves each line's number.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, regexp_replace

from spokehouse.sources.workspace import materialize

# A header starts with one of these fields. Files without one get positional keys.
FIRST_HEADER_FIELDS = ("tripduration", "bikeid")
POSITIONAL_KEYS = tuple(f"col{position}" for position in range(1, 16))

_BOM_OR_TRAILING_CR_PATTERN = r"\A\x{FEFF}|\r\z"
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"'
# Matches consecutive fields, each with its trailing comma, and stops at an unclosed quote.
_NEXT_FIELD_PATTERN = rf'\G((?:{_QUOTED_FIELD_PATTERN}|(?!"))[^,]*+),'


def _with_csv_fields(lines: DataFrame) -> DataFrame:
    """Split ``text`` into an array of unquoted ``fields``, which is null if a quote is unclosed."""
    unquoted_field = f"""IF(startswith(field, '"'),
                      replace(regexp_replace(field, r'\\A{_QUOTED_FIELD_PATTERN}', '$1'), '""', '"'), field)"""
    return lines.selectExpr(
        "*",
        f"regexp_extract_all(concat(text, ','), r'{_NEXT_FIELD_PATTERN}', 1) AS written",
        f"IF(array_join(written, ',') = text, transform(written, field -> {unquoted_field}), NULL) AS fields",
    )


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank, non-header line into JSON ``raw_data``, or report the error in ``problem``.

    The payload maps the file's column names to the line's fields, preserving whitespace and order.
    """
    first_field_pattern = "|".join(FIRST_HEADER_FIELDS)
    cleaned = (
        lines.withColumn(
            "text", regexp_replace("line_text", _BOM_OR_TRAILING_CR_PATTERN, "")
        )
        .filter("trim(text) <> ''")
        .withColumn(
            "is_header",
            col("text").rlike(rf'(?i)\A("?)(?:{first_field_pattern})\1(?:,|\z)'),
        )
    )
    headers = materialize(
        cleaned.groupBy("filename")
        .agg(expr("min_by(IF(is_header, text, NULL), line_number) AS text"))
        .filter("text IS NOT NULL")
        .transform(_with_csv_fields)
        .selectExpr(
            "filename",
            "coalesce(transform(fields, name -> replace(lower(name), ' ', '_')), array()) AS header",
        )
    )
    # Serialize each entry separately, because a single map would fail on duplicate column names.
    json_entries = (
        "zip_with(keys, fields, (key, field) -> btrim(to_json(map(key, field)), '{}'))"
    )
    return (
        _with_csv_fields(
            cleaned.filter("NOT is_header").join(headers, "filename", "left")
        )
        .selectExpr(
            "*",
            f"coalesce(header, array{POSITIONAL_KEYS}) AS keys",
            """CASE WHEN fields IS NULL THEN 'open_quote'
                    WHEN size(fields) <> size(keys) THEN 'wrong_field_count' END AS problem""",
        )
        .selectExpr(
            *lines.columns,
            "problem",
            f"IF(problem IS NULL, concat('{{', array_join({json_entries}, ','), '}}'), NULL) AS raw_data",
        )
    )
