"""Reporting labels for hours, days and months."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import when

from spokehouse.functions.rules import label_by_hour, case_when, label_by_index

# Hour ranges of the daily peaks (inclusive).
MORNING_PEAK = (7, 9)
LUNCH_PEAK = (12, 14)
EVENING_PEAK = (17, 19)

# Published labels, keyed by hour range.
PEAK_PERIODS = {
    MORNING_PEAK: "Morning Peak (7-9 AM)",
    LUNCH_PEAK: "Lunch Peak (12-2 PM)",
    EVENING_PEAK: "Evening Peak (5-7 PM)",
}
DAY_SEGMENTS = {(6, 10): "Morning", (11, 15): "Afternoon", (16, 20): "Evening"}
# Meteorological seasons: three months each, starting in December.
SEASONS = ("Winter", "Spring", "Summer", "Fall")


def peak_period(hour: str) -> Column:
    return label_by_hour(hour, PEAK_PERIODS, "Off-Peak")


def day_segment(hour: str) -> Column:
    return label_by_hour(hour, DAY_SEGMENTS, "Night")


def day_type(is_weekend: Column) -> Column:
    return when(is_weekend, "Weekend").otherwise("Weekday")


def season(month: str) -> Column:
    return label_by_index(f"{month} % 12 DIV 3", SEASONS)


def month_recency(year: str, month: str, as_of: date) -> Column:
    is_current = f"{year} = {as_of.year} AND {month} = {as_of.month}"
    return case_when([(is_current, "Current Month")], "Historical")
