"""Parse typed values from payload strings. Malformed values become null.

Spark's casts are lenient: they accept ``8190`` as a year and ``40.3d`` as a number. Each parser
therefore validates the format with a regex first and uses the cast only for the conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Timestamp and number formats used in the source files.
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"
SLASH_TIMESTAMP_PATTERN = r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4}) (\d\d?:\d\d)\z"
NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def _if_matches_sql(text: str, pattern: str, value: str) -> str:
    return f"IF({text} RLIKE r'{pattern}', {value}, NULL)"


def read_text(text: str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return expr(f"nullif(trim({text}), '')")


def read_time(text: str) -> Column:
    """A time such as ``2024-07-01 08:15:00.250``."""
    return expr(
        _if_matches_sql(text, TIMESTAMP_PATTERN, f"try_cast({text} AS TIMESTAMP_NTZ)")
    )


def read_slash_time(text: str) -> Column:
    """A month-first time such as ``2/1/2015 0:01``."""
    year_first = f"regexp_replace({text}, r'{SLASH_TIMESTAMP_PATTERN}', '$3-$1-$2 $4')"
    return expr(
        _if_matches_sql(
            text, SLASH_TIMESTAMP_PATTERN, f"try_cast({year_first} AS TIMESTAMP_NTZ)"
        )
    )


def read_number(text: str) -> Column:
    return expr(_if_matches_sql(text, NUMBER_PATTERN, f"try_cast({text} AS DOUBLE)"))


def read_integer(text: str) -> Column:
    """Parse a number and round it half away from zero, returning null on int overflow."""
    # Casting to decimal avoids precision loss, but extreme exponents must be filtered out first.
    magnitude = f"abs(try_cast({text} AS DOUBLE))"
    rounded = f"try_cast(try_cast({text} AS DECIMAL(11, 0)) AS INT)"
    value = (
        f"CASE WHEN {magnitude} < 0.1 THEN 0 WHEN {magnitude} < 1e10 THEN {rounded} END"
    )
    return expr(_if_matches_sql(text, NUMBER_PATTERN, value))
