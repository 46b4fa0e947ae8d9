"""Rider attributes: rider type, gender and age."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from spokehouse.functions.rules import case_when, label_by_threshold

MIN_BIRTH_YEAR = 1900
DEFAULT_AGE = 35

# Published labels. Age groups are keyed by inclusive upper bound, genders by code.
AGE_GROUPS = {17: "Under 18", 25: "18-25", 35: "26-35", 50: "36-50", 65: "51-65"}
GENDERS = {1: "Male", 2: "Female"}


def rider_type(usertype: str) -> Column:
    """Normalise ``usertype`` to ``Subscriber``, ``Customer`` or ``Unknown`` (case-insensitive)."""
    return case_when(
        [
            (f"lower({usertype}) = 'subscriber'", "Subscriber"),
            (f"lower({usertype}) IN ('customer', 'casual')", "Customer"),
        ],
        "Unknown",
    )


def gender_label(gender: str) -> Column:
    return label_by_threshold(gender, "=", GENDERS, "Not Specified")


def age(birth_year: str, year: int) -> Column:
    """Return the age in ``year``, or ``DEFAULT_AGE`` if the birth year is null or out of range."""
    return expr(f"""IF({birth_year} >= {MIN_BIRTH_YEAR} AND {birth_year} <= {year},
               {year} - {birth_year}, {DEFAULT_AGE})""")


def age_group(birth_year: str, year: int) -> Column:
    """Return the age group in ``year``. Unlike :func:`age`, this does not range-check the birth year."""
    return label_by_threshold(
        f"coalesce({year}L - {birth_year}, {DEFAULT_AGE})", "<=", AGE_GROUPS, "65+"
    )
