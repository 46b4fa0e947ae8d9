"""Ratios of non-negative integers, rounded half up without floating-point error.

Published metrics feed thresholds and rankings, so a ratio of exactly 1.005 must round to 1.01 on every
run. Rounding in integer arithmetic guarantees that. A zero denominator returns null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def _round_half_up_sql(numerator: str, denominator: str, scale: int) -> str:
    divisor = f"nullif(2L * ({denominator}), 0)"
    return f"(({2 * scale}L * ({numerator}) + ({denominator})) DIV {divisor})"


def rounded_ratio(numerator: str, denominator: str) -> Column:
    """Return the ratio rounded to the nearest integer."""
    return expr(_round_half_up_sql(numerator, denominator, 1))


def ratio_in_hundredths(numerator: str, denominator: str) -> Column:
    """Return the ratio as an integer number of hundredths, for use in downstream arithmetic."""
    return expr(_round_half_up_sql(numerator, denominator, 100))


def ratio(numerator: str, denominator: str, decimals: int = 2) -> Column:
    scale = 10**decimals
    return expr(f"{_round_half_up_sql(numerator, denominator, scale)} / {scale}D")


def percent(part: str, total: str, decimals: int = 2) -> Column:
    return ratio(f"100L * ({part})", total, decimals)
