"""Build label expressions from ordered business rules."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def _quote_sql_string(label: str) -> str:
    return "'" + label.replace("\\", "\\\\").replace("'", "\\'") + "'"


def case_when(rules: Iterable[tuple[str, str]], default: str) -> Column:
    """Return the label of the first matching ``(condition, label)`` rule. Null conditions do not match."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {_quote_sql_string(label)}"
        for condition, label in rules
    )
    return expr(f"CASE {when_clauses} ELSE {_quote_sql_string(default)} END")


def label_by_threshold(
    value: str, comparison: str, thresholds: Mapping[int, str], default: str
) -> Column:
    """Return the label of the first threshold for which ``value <comparison> threshold`` is true."""
    rules = (
        (f"({value}) {comparison} {threshold}", label)
        for threshold, label in thresholds.items()
    )
    return case_when(rules, default)


def label_by_index(index: str, labels: Iterable[str]) -> Column:
    """Return the label at the zero-based ``index``."""
    return expr(f"get(array({', '.join(map(_quote_sql_string, labels))}), {index})")


def label_by_hour(
    hour: str, hour_ranges: Mapping[tuple[int, int], str], default: str
) -> Column:
    """Return the label of the inclusive ``(start, end)`` hour range that contains ``hour``."""
    labels = {
        hour_of_day: label
        for (start, end), label in hour_ranges.items()
        for hour_of_day in range(start, end + 1)
    }
    return label_by_index(
        hour, (labels.get(hour_of_day, default) for hour_of_day in range(24))
    )
