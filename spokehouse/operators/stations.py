"""Station tables derived from trips: dimension, current lookup, deduplicated list and history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    datediff,
    expr,
    isnull,
    lag,
    lead,
    row_number,
    struct,
    zeroifnull,
)

from spokehouse.functions.clock import days_before, month_start
from spokehouse.functions.geo import distance_km, in_service_area
from spokehouse.functions.ratios import percent, ratio
from spokehouse.functions.rules import case_when, label_by_threshold

STATION_ATTRIBUTES = ("station_name", "latitude", "longitude")
# A variant is an id plus its attributes. Renames, moves and coordinate drift give an id several variants.
VARIANT_KEYS = ("station_id", *STATION_ATTRIBUTES)

# Published labels: tier by visit count, recency by idle days, and operational status.
PERFORMANCE_TIERS = {
    10_000: "Tier 1: Super Station",
    5_000: "Tier 2: High Traffic",
    2_000: "Tier 3: Medium Traffic",
    1_000: "Tier 4: Low Traffic",
}
RECENCY_LABELS = {7: "Active This Week", 30: "Active This Month"}
OPERATIONAL_STATUS_RULES = [
    ("operational_days < 7", "NEW STATION"),
    (f"idle_days > {max(RECENCY_LABELS)}", "REQUIRES ATTENTION"),
    ("avg_daily_activities > 50", "HIGH PERFORMANCE"),
]


def _build_visit_struct_sql(side: str, time_col: str) -> str:
    return f"""struct(
        '{side}' AS side, {time_col} AS visit_time,
        trim({side}_station_id) AS station_id, trim({side}_station_name) AS station_name,
        {side}_latitude AS latitude, {side}_longitude AS longitude)"""


def sightings(records_df: DataFrame) -> DataFrame:
    """Return one row per trip endpoint that has a station id, a name and coordinates in the service area."""
    endpoints_sql = f"inline(array({_build_visit_struct_sql('start', 'starttime')}, {_build_visit_struct_sql('end', 'stoptime')}))"
    return (
        records_df.selectExpr(endpoints_sql, "usertype", "bikeid")
        .filter("station_id <> '' AND station_name <> ''")
        .filter(in_service_area("latitude", "longitude"))
    )


def visits(records_df: DataFrame) -> DataFrame:
    """Return the :func:`sightings` of records that have both timestamps, regardless of trip duration."""
    return sightings(
        records_df.filter("starttime IS NOT NULL AND stoptime IS NOT NULL")
    )


def _aggregate_activity(
    distinct_visits_df: DataFrame, period: Column, *extra_aggs: Column
) -> DataFrame:
    return distinct_visits_df.groupBy(*VARIANT_KEYS, period).agg(
        expr("count(bikeid) AS activities"),
        expr(
            "count(IF(usertype = 'Subscriber', bikeid, NULL)) AS subscriber_activities"
        ),
        expr("count(IF(usertype = 'Customer', bikeid, NULL)) AS customer_activities"),
        *extra_aggs,
    )


def aggregate_daily_activity(records_df: DataFrame) -> DataFrame:
    """Count distinct visits per station variant and day. Null bike ids produce a row but are not counted."""
    return _aggregate_activity(
        visits(records_df).distinct(), expr("DATE(visit_time) AS activity_date")
    )


def aggregate_monthly_activity(distinct_visits_df: DataFrame) -> DataFrame:
    """Count visits and active days per station variant and month."""
    # Encode each month's active days as a bitmask to reduce shuffle size.
    return _aggregate_activity(
        distinct_visits_df,
        month_start("visit_time").alias("month_start"),
        expr("bit_count(bit_or(shiftleft(1L, day(visit_time)))) AS active_days"),
        expr("DATE(min(visit_time)) AS first_day"),
        expr("DATE(max(visit_time)) AS last_day"),
    )


def build_station_dimension(records_df: DataFrame, as_of: date) -> DataFrame:
    """Return one row per station variant, with its traffic, tier and status on ``as_of``."""
    return build_dimension_from_monthly_activity(
        aggregate_monthly_activity(visits(records_df).distinct()), as_of
    )


def build_dimension_from_monthly_activity(
    monthly_df: DataFrame, as_of: date
) -> DataFrame:
    """Roll up the output of :func:`aggregate_monthly_activity` into the station dimension."""
    totals_df = monthly_df.groupBy(*VARIANT_KEYS).agg(
        F.sum("activities").alias("total_trip_activities"),
        F.sum("active_days").alias("active_days_count"),
        F.sum("subscriber_activities").alias("subscriber_activities"),
        F.sum("customer_activities").alias("customer_activities"),
        F.min("first_day").alias("first_activity_date"),
        F.max("last_day").alias("last_activity_date"),
    )
    return totals_df.withColumns(
        {
            "avg_daily_activities": ratio("total_trip_activities", "active_days_count"),
            "pct_subscriber": percent("subscriber_activities", "total_trip_activities"),
            "operational_days": datediff("last_activity_date", "first_activity_date"),
            "idle_days": days_before(as_of, "last_activity_date"),
        }
    ).withColumns(
        {
            "performance_tier": label_by_threshold(
                "total_trip_activities", ">", PERFORMANCE_TIERS, "Tier 5: Niche Station"
            ),
            "activity_recency": label_by_threshold(
                "idle_days", "<=", RECENCY_LABELS, "Dormant Station"
            ),
            "operational_status": case_when(
                OPERATIONAL_STATUS_RULES, "STABLE OPERATION"
            ),
        }
    )


def get_current_stations(dimension_df: DataFrame) -> DataFrame:
    """Return the most recently active variant of each station id, so that joins on the id do not fan out.

    Ties are broken by highest activity count, then by name and coordinates in ascending order.
    """
    sort_key = struct(
        expr("-unix_date(last_activity_date) AS staleness"),
        expr("-total_trip_activities AS quietness"),
        *STATION_ATTRIBUTES,
        "performance_tier",
        "total_trip_activities",
        "last_activity_date",
    )
    return (
        dimension_df.groupBy("station_id")
        .agg(F.min(sort_key).alias("current"), count("*").alias("variant_count"))
        .select("station_id", "current.*", "variant_count")
        .drop("staleness", "quietness")
    )


def _get_most_frequent_attributes(
    counts_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the station attributes with the highest ``count`` per key, breaking ties in ascending order."""
    most_frequent = F.min(struct(expr("-count AS rarity"), *STATION_ATTRIBUTES))
    return (
        counts_df.groupBy(*keys)
        .agg(most_frequent.alias("usual"), *extra_aggs)
        .select("*", "usual.*")
        .drop("usual", "rarity")
    )


def get_unique_stations(records_df: DataFrame) -> DataFrame:
    """Return exactly one row per station id, with its most frequent attributes and visit counts."""
    counts_df = visits(records_df).groupBy(*VARIANT_KEYS, "side", "usertype").count()
    # The second grouping set emits one row per rider type, so the final aggregation needs no distinct count.
    counts_df = counts_df.groupingSets(
        [VARIANT_KEYS, ("station_id", "usertype")], *VARIANT_KEYS, "usertype"
    ).agg(
        expr("IF(grouping(usertype) = 1, sum(count), 0) AS count"),
        expr(
            "IF(grouping(usertype) = 1, sum(IF(side = 'start', count, 0)), 0) AS starts"
        ),
    )
    return _get_most_frequent_attributes(
        counts_df,
        ["station_id"],
        F.sum("count").alias("observations"),
        F.sum("starts").alias("start_observations"),
        count("usertype").alias("user_types_served"),
    ).selectExpr(
        *VARIANT_KEYS,
        "observations",
        "start_observations",
        "observations - start_observations AS end_observations",
        "user_types_served",
    )


def build_station_versions(records_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension, starting a version when a month's most frequent attributes change.

    The monthly grain prevents isolated misspellings or coordinate drift from creating versions.
    """
    counts_df = (
        visits(records_df)
        .groupBy(*VARIANT_KEYS, month_start("visit_time").alias("valid_from"))
        .count()
    )
    window = Window.partitionBy("station_id").orderBy("valid_from")
    attributes = struct(*STATION_ATTRIBUTES)
    return (
        _get_most_frequent_attributes(counts_df, ["station_id", "valid_from"])
        .withColumn("unchanged", attributes.eqNullSafe(lag(attributes).over(window)))
        .filter("NOT unchanged")
        .select(
            "station_id",
            row_number().over(window).alias("version_number"),
            *STATION_ATTRIBUTES,
            "valid_from",
            lead("valid_from").over(window).alias("valid_to"),
        )
        .withColumn("is_current", isnull("valid_to"))
    )


def reconcile_stations(observed_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Reconcile :func:`get_unique_stations` with the operator's registry, with one row per id in either."""
    listed_df = registry_df.selectExpr(
        "station_id",
        "true AS is_listed",
        "station_name AS registry_name",
        "latitude AS registry_latitude",
        "longitude AS registry_longitude",
    )
    status = case_when(
        [("is_listed IS NULL", "unlisted"), ("observations IS NULL", "unused")],
        "matched",
    )
    offset_km = distance_km(
        "latitude", "longitude", "registry_latitude", "registry_longitude"
    )
    return observed_df.join(listed_df, "station_id", "full").select(
        "station_id",
        status.alias("status"),
        expr("station_name AS observed_name"),
        "registry_name",
        zeroifnull("observations").alias("observations"),
        expr("lower(station_name) <> lower(trim(registry_name)) AS name_differs"),
        offset_km.alias("offset_km"),
    )
