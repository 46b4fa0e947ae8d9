"""Jobs that use sketches to trade a little accuracy for bounded memory use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from spokehouse.operators import sketches
from spokehouse.plans.common import resolve_output_dir, read_trips, overwrite_and_read
from spokehouse.sources.tables import Table


def approx_route_bikes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches and use them to estimate the distinct bikes per route."""
    path = f"{resolve_output_dir(spark, output_dir)}/route_bike_sketches"
    monthly_df = sketches.build_monthly_route_sketches(read_trips(spark, data_dir))
    monthly_df = monthly_df.withColumn("trip_year", year("month_start"))
    return sketches.estimate_bikes_per_route(
        overwrite_and_read(monthly_df, Table(spark, path, ["trip_year"]))
    )


def approx_rolling_active_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's distinct active bikes over the trailing 7, 30 and 90 days."""
    return sketches.estimate_rolling_active_bikes(read_trips(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail durations of trips per month and rider type."""
    return sketches.estimate_duration_quantiles(read_trips(spark, data_dir))


def approx_heavy_routes(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = sketches.HEAVY_HITTER_MIN_SHARE,
) -> DataFrame:
    """Find the routes with at least ``share`` of all one-way trips, without counting every route."""
    return sketches.find_heavy_hitter_routes(read_trips(spark, data_dir), share)
