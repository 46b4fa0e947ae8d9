"""Forecast a station's daily departures as its recent level times its weekly seasonality.

The level is an exponentially weighted mean of weekly departures since the station's first active
week. The seasonality is the split between weekend and weekday trips. It is estimated from the full
history with exponential decay, and shrunk towards the global split for stations with few trips.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, expr, floor, lit, when

from spokehouse.functions.clock import days_before, is_weekend

HALF_LIFE_WEEKS = 3
SEASONALITY_HALF_LIFE_WEEKS = 52
PRIOR_TRIPS = 30
RECENT_DAYS = 31


def train(departures: DataFrame, forecast_start: date, model_dir: str) -> None:
    """Fit on daily ``departures`` before ``forecast_start`` and save to a new directory, ``model_dir``."""
    decay = 0.5 ** (1 / HALF_LIFE_WEEKS)
    weekly_counts = (
        departures.withColumn(
            "weeks_ago", floor((days_before(forecast_start, "activity_date") - 1) / 7)
        )
        .filter("weeks_ago >= 0")
        .groupBy(
            "station_id", "weeks_ago", is_weekend("activity_date").alias("weekend")
        )
        .agg(
            F.sum("departures").alias("trips"),
            F.max("activity_date").alias("last_departure"),
        )
        .withColumn(
            "faded",
            expr(f"trips * pow(0.5D, weeks_ago / {SEASONALITY_HALF_LIFE_WEEKS})"),
        )
    )
    global_weekend_share = weekly_counts.selectExpr(
        "try_divide(sum(IF(weekend, faded, 0)), sum(faded))"
    ).scalar()
    (
        weekly_counts.groupBy("station_id")
        .agg(
            F.sum("faded").alias("trips"),
            expr("sum(IF(weekend, faded, 0)) AS weekend_trips"),
            expr(f"sum(trips * pow({decay}D, weeks_ago)) AS weighted_trips"),
            expr(
                f"(1 - pow({decay}D, max(weeks_ago) + 1)) / (1 - {decay}D) AS weighted_weeks"
            ),
            F.max("last_departure").alias("last_departure"),
        )
        .withColumn("usual_share", global_weekend_share)
        .selectExpr(
            "station_id",
            "last_departure",
            "weighted_trips / weighted_weeks AS weekly_departures",
            f"(weekend_trips + {PRIOR_TRIPS} * usual_share) / (trips + {PRIOR_TRIPS}) AS weekend_share",
        )
        .write.parquet(model_dir)
    )


def predict(
    spark: SparkSession, model_dir: str, forecast_start: date, horizon_days: int
) -> DataFrame:
    """Forecast ``predicted_departures`` over ``horizon_days`` days for recently active stations."""
    daily_share = when(
        is_weekend("forecast_date"), expr("weekend_share / 2")
    ).otherwise(expr("(1 - weekend_share) / 5"))
    return (
        spark.read.parquet(model_dir)
        .filter(days_before(forecast_start, "last_departure") <= RECENT_DAYS)
        .withColumn("ahead", expr(f"explode(sequence(0, {horizon_days - 1}))"))
        .withColumn("forecast_date", date_add(lit(forecast_start), "ahead"))
        .select(
            "station_id",
            "forecast_date",
            F.round(col("weekly_departures") * daily_share, 4).alias(
                "predicted_departures"
            ),
        )
    )


def with_actuals_and_baseline(
    forecast: DataFrame, departures: DataFrame, forecast_start: date
) -> DataFrame:
    """Join actual ``departures`` and a seasonal naive baseline (same weekday of the last training week)."""
    days_ahead = -days_before(forecast_start, "forecast_date")
    naive_date = date_add(lit(forecast_start), days_ahead % 7 - 7)
    actual_df = departures.toDF("station_id", "forecast_date", "actual_departures")
    naive_df = departures.toDF("station_id", "naive_date", "naive_departures")
    return (
        forecast.withColumn("naive_date", naive_date)
        .join(actual_df, ["station_id", "forecast_date"], "left")
        .join(naive_df, ["station_id", "naive_date"], "left")
        .select(
            "station_id",
            "forecast_date",
            "actual_departures",
            "naive_departures",
            "predicted_departures",
        )
        .fillna(0)
    )


def quality(compared: DataFrame) -> DataFrame:
    """Compute the RMSE of the forecast and of the seasonal naive baseline."""
    return compared.selectExpr(
        "count(*) AS station_days",
        "sqrt(avg(pow(predicted_departures - actual_departures, 2))) AS root_mean_squared_error",
        "sqrt(avg(pow(naive_departures - actual_departures, 2))) AS baseline_root_mean_squared_error",
    )
