"""Staging: parse raw payloads of every schema version into one typed table with data quality tiers."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, get, lit, trim, when

from spokehouse.functions import riders
from spokehouse.functions.clock import month_name, seconds_between
from spokehouse.functions.rules import case_when
from spokehouse.functions.values import read_integer, read_text
from spokehouse.operators import payloads
from spokehouse.operators.payloads import (
    TIMESTAMP_FIELDS,
    parse_first_valid,
    filename_contains_year,
)
from spokehouse.sources.feeds import LINEAGE_COLUMNS

# Payload keys for rider attributes, which are the same in every schema version.
USERTYPE_KEYS = ("usertype", "member_casual", "col13")
BIRTH_YEAR_KEYS = ("birth_year", "col14")
GENDER_KEYS = ("gender", "col15")

# Years whose files contain self-reported demographics, and years for which they are imputed.
YEARS_WITH_BIRTH_YEAR = (2013, 2014, 2015, 2026, 2027)
YEARS_WITH_GENDER = (2013, 2014, 2015, 2025, 2026)
YEARS_WITH_IMPUTED_DEMOGRAPHICS = (2022, 2023, 2024)

# Imputed values for each of the 100 buckets that rows are hashed into.
NUM_IMPUTATION_BUCKETS = 100
DEFAULT_BIRTH_YEAR = 1988
BIRTH_YEAR_BY_BUCKET = [*range(2005, 1957, -1), 1950, 1945] + [DEFAULT_BIRTH_YEAR] * 50
GENDER_BY_BUCKET = [
    2 if bucket % 10 <= 2 and bucket != 2 else 1 for bucket in range(70)
] + [0] * 30

QUALITY_TIER_RULES = [
    ("tripduration IS NULL", "Low Quality"),
    ("start_station_id IS NOT NULL AND end_station_id IS NOT NULL", "High Quality"),
    ("coalesce(start_station_name, end_station_name) IS NOT NULL", "Medium Quality"),
]

STAGED_COLUMNS = (
    "tripduration",
    *payloads.FIELD_MAPPINGS,
    "usertype",
    "birth_year",
    "gender",
    "gender_category",
    "age",
    "age_group",
    "month_name",
    "data_quality_tier",
    *LINEAGE_COLUMNS,
    "recovered_as",
)


def _derive_usertype() -> Column:
    usertype = trim("payload.usertype")
    member_casual = col("payload.member_casual")
    return (
        when(usertype.isin("Subscriber", "member"), "Subscriber")
        .when(
            usertype.isin("Customer", "casual") | (member_casual == "casual"),
            "Customer",
        )
        .when(member_casual == "member", "Subscriber")
        .otherwise(read_text("payload.col13"))
    )


def _impute_by_row_number(values_by_bucket: list[int]) -> Column:
    """Select a value by hashing the file row number, so that imputation is deterministic across runs."""
    bucket_sql = f"BIGINT(conv(left(md5(STRING(file_row_number)), 8), 16, 10)) % {NUM_IMPUTATION_BUCKETS}"
    return expr(f"array({', '.join(map(str, values_by_bucket))})[{bucket_sql}]")


def _derive_birth_year() -> Column:
    reported_year = parse_first_valid(read_integer, BIRTH_YEAR_KEYS)
    return (
        when(filename_contains_year(YEARS_WITH_BIRTH_YEAR), reported_year)
        .when(
            filename_contains_year(YEARS_WITH_IMPUTED_DEMOGRAPHICS),
            _impute_by_row_number(BIRTH_YEAR_BY_BUCKET),
        )
        .otherwise(DEFAULT_BIRTH_YEAR)
    )


def _parse_gender(text: str) -> Column:
    return get(expr("array(0, 1, 2)"), read_integer(text))


def _derive_gender() -> Column:
    reported_gender = parse_first_valid(_parse_gender, GENDER_KEYS)
    gender = when(filename_contains_year(YEARS_WITH_GENDER), reported_gender).when(
        filename_contains_year(YEARS_WITH_IMPUTED_DEMOGRAPHICS),
        _impute_by_row_number(GENDER_BY_BUCKET),
    )
    return coalesce(gender, lit(0))


def parse_records(
    raw: DataFrame,
    filename_col: str = "filename",
    helper_cols: Mapping[str, Column] | None = None,
    **columns: Column,
) -> DataFrame:
    """Add typed trip record columns to every raw row. Fields that fail to parse are null.

    The file name in ``filename_col`` determines the schema version. That column may be one of
    ``helper_cols``, which are computed first.
    """
    rider_cols = {
        "usertype": _derive_usertype(),
        "birth_year": _derive_birth_year(),
        "gender": _derive_gender(),
    }
    field_cols = payloads.build_field_columns(
        *payloads.FIELD_MAPPINGS, name=filename_col
    )
    payload_keys = payloads.get_payload_keys(*field_cols).union(
        USERTYPE_KEYS, BIRTH_YEAR_KEYS, GENDER_KEYS
    )
    return payloads.with_payload_columns(
        raw, field_cols | rider_cols | columns, payload_keys, helper_cols
    )


def stage_records(parsed_df: DataFrame, as_of: date) -> DataFrame:
    """Add derived columns and a quality tier to the :func:`parse_records` rows that have both timestamps.

    Ages are calculated for the year of ``as_of``. Rows with reversed timestamps are kept, with a null
    ``tripduration`` and the lowest quality tier.
    """
    return (
        parsed_df.filter("starttime IS NOT NULL AND stoptime IS NOT NULL")
        .withColumns(
            {
                "gender_category": riders.gender_label("gender"),
                "age": riders.age("birth_year", as_of.year),
                "age_group": riders.age_group("birth_year", as_of.year),
                "tripduration": when(
                    expr("starttime <= stoptime"), seconds_between(*TIMESTAMP_FIELDS)
                ),
                "month_name": month_name("month(starttime)"),
            }
        )
        .withColumn("data_quality_tier", case_when(QUALITY_TIER_RULES, "Low Quality"))
        .select(*STAGED_COLUMNS)
    )


def staged_trips(raw: DataFrame, as_of: date) -> DataFrame:
    """Parse and stage each raw row whose timestamps both parse under the schema implied by its file name."""
    # Null out the raw payload in the same step to avoid copying it downstream.
    parsed_df = parse_records(raw, raw_data=lit(None))
    return stage_records(
        parsed_df.withColumn("recovered_as", lit(None).cast("string")), as_of
    )
