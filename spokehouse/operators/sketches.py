"""Approximate aggregations that use bounded-size sketches where exact results are expensive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    to_date,
    xxhash64,
)

from spokehouse.functions.clock import month_start
from spokehouse.operators.facts import ROUTE_KEYS, filter_one_way_trips
from spokehouse.operators.tuning import with_optimizer_barrier

# A HyperLogLog sketch with 2**14 registers uses at most 16 KB and has a typical error of 0.8%.
SKETCH_PRECISION = 14
ROLLING_WINDOW_DAYS = (7, 30, 90)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
HEAVY_HITTER_MIN_SHARE = 0.002


def _build_bike_sketch() -> Column:
    # Prefix the id because HLL sketches ignore empty strings, which are valid bike ids.
    return hll_sketch_agg(expr("concat('#', bikeid)"), SKETCH_PRECISION).alias(
        "bike_sketch"
    )


def build_monthly_route_sketches(trips_df: DataFrame) -> DataFrame:
    """Return the trip count and an HLL sketch of bike ids per route and month."""
    return (
        filter_one_way_trips(trips_df)
        .groupBy(*ROUTE_KEYS, month_start("starttime").alias("month_start"))
        .agg(
            count("*").alias("trip_count"),
            _build_bike_sketch(),
        )
    )


def estimate_bikes_per_route(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct bikes per route by merging any months of :func:`build_monthly_route_sketches`."""
    return sketches_df.groupBy(*ROUTE_KEYS).agg(
        F.sum("trip_count").alias("trip_count"),
        hll_sketch_estimate(hll_union_agg("bike_sketch")).alias("approx_bikes"),
    )


def estimate_rolling_active_bikes(
    trips_df: DataFrame, window_days: Sequence[int] = ROLLING_WINDOW_DAYS
) -> DataFrame:
    """Estimate distinct active bikes over each trailing window in ``window_days``, per day with trips."""
    daily_df = trips_df.groupBy(to_date("starttime").alias("activity_date")).agg(
        count("*").alias("trip_count"),
        _build_bike_sketch(),
    )
    # Partition the dates into blocks as long as the longest window. Replicating each day into the next
    # block gives every block the lookback its windows need, so blocks run in parallel.
    block_days = max(window_days)
    window = Window.partitionBy("block").orderBy("day_number")
    estimate_cols = (
        hll_sketch_estimate(
            hll_union_agg("bike_sketch").over(window.rangeBetween(1 - days, 0))
        ).alias(f"bikes_{days}d")
        for days in window_days
    )
    return (
        daily_df.selectExpr(
            "*",
            "unix_date(activity_date) AS day_number",
            "explode(array(0, 1)) AS lent",
        )
        .withColumn("block", expr(f"floor(day_number / {block_days}) + lent"))
        .select("activity_date", "trip_count", *estimate_cols, "lent")
        .filter("lent = 0")
        .drop("lent")
    )


def estimate_duration_quantiles(trips_df: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 trip durations per month and rider type."""
    quantiles = percentile_approx(
        "duration_seconds", [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    return (
        trips_df.groupBy(month_start("starttime").alias("month_start"), "usertype")
        .agg(count("*").alias("trip_count"), quantiles.alias("quantiles"))
        .selectExpr(
            "* EXCEPT (quantiles)",
            "quantiles[0] AS p50_seconds",
            "quantiles[1] AS p90_seconds",
            "quantiles[2] AS p99_seconds",
        )
    )


def find_heavy_hitter_routes(
    trips_df: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Return the routes with at least ``min_share`` of all one-way trips, without counting every route.

    The first pass finds candidates using just over ``1 / min_share`` counters, with no false negatives.
    The second pass counts each candidate and aggregates all other routes into a single group.
    """
    routes_df = filter_one_way_trips(trips_df).select(
        *ROUTE_KEYS, xxhash64(*ROUTE_KEYS).alias("fingerprint")
    )
    (candidates,) = routes_df.stat.freqItems(
        ["fingerprint"], support=0.9 * min_share
    ).first()
    candidates_sql = ", ".join(map(str, candidates)) or "NULL"
    group_cols = (
        expr(f"IF(fingerprint IN ({candidates_sql}), {key}, NULL) AS {key}")
        for key in ROUTE_KEYS
    )
    counts_df = with_optimizer_barrier(
        routes_df.groupBy(*group_cols).agg(count("*").alias("approx_trip_count"))
    )
    return (
        counts_df.withColumn(
            "total_trips", counts_df.agg(F.sum("approx_trip_count")).scalar()
        )
        .filter("start_station_id IS NOT NULL")
        .filter(col("approx_trip_count") / col("total_trips") >= min_share)
    )
