"""Trip-level models that predict duration, rider type and rider age."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, exp, expr, lit, percentile_approx, when

from spokehouse.functions.geo import distance_km, in_service_area
from spokehouse.functions.riders import DEFAULT_AGE
from spokehouse.learning.regression import TripRegression
from spokehouse.operators.facts import (
    MAX_TRIP_SECONDS,
    MIN_TRIP_SECONDS,
    ROUTE_KEYS,
    deduplicate_by_row_key,
)

MIN_RIDER_AGE = 16
MAX_RIDER_AGE = 90
CUSTOMER_THRESHOLD = 0.5

# Start hours of the time-of-day buckets, each of which has a different rider mix.
_DAY_PART_START_HOURS = (5, 10, 16, 20, 22)
_TIME_FEATURES = {
    "day_part": " + ".join(
        f"INT(hour(starttime) >= {hour})" for hour in _DAY_PART_START_HOURS
    ),
    "weekend": "weekday(starttime) >= 5",
}
_TIME_TERMS = [
    f"day_part = {day_part} AND weekend = {weekend}"
    for day_part in range(len(_DAY_PART_START_HOURS) + 1)
    for weekend in ("false", "true")
][1:]
# Log distance and log pace, binned to 0.1 and 0.25. The 0.2 km offset accounts for undocking and docking.
_LOG_KM = "rint(10 * ln(km + 0.2)) / 10"
_LOG_PACE = (
    "least(greatest(rint(4 * ln(duration_seconds / (km + 0.2) / 300)) / 4, -1), 1.5)"
)

DURATION_MODEL = TripRegression(
    label="ln(duration_seconds)",
    family="gaussian",
    traits={
        **_TIME_FEATURES,
        "log_km": _LOG_KM,
        "rider": "usertype",
        "decade": "recorded_age DIV 10",
    },
    terms=[
        *_TIME_TERMS,
        "log_km",
        "log_km * log_km",
        "log_km IS NULL",
        "rider = 'Customer'",
        "rider = 'Unknown'",
        "greatest(decade - 3, 0)",
        "IF(log_km IS NULL, start_effect, 0)",
        "IF(log_km IS NULL, end_effect, 0)",
    ],
    effect_step=0.2,
)

RIDER_TYPE_MODEL = TripRegression(
    label="INT(usertype = 'Customer')",
    family="binomial",
    traits={
        **_TIME_FEATURES,
        "slowness": f"IF(km > 0, {_LOG_PACE}, NULL)",
        "returns": "start_station_id = end_station_id",
        "gender_given": "coalesce(gender IN (1, 2), false)",
        "decade": "recorded_age DIV 10",
    },
    terms=[
        *_TIME_TERMS,
        "slowness",
        "greatest(slowness - 0.5, 0)",
        "slowness IS NULL",
        "returns",
        "gender_given",
        "decade",
        "decade IS NULL",
        "start_effect",
        "end_effect",
    ],
    effect_step=0.1,
)

RIDER_AGE_MODEL = TripRegression(
    label="recorded_age",
    family="gaussian",
    traits={
        **_TIME_FEATURES,
        "slowness": f"IF(km > 0, {_LOG_PACE}, NULL)",
        "rider": "usertype",
    },
    terms=[
        *_TIME_TERMS,
        "slowness",
        "greatest(slowness - 0.5, 0)",
        "rider = 'Customer'",
        "rider = 'Unknown'",
        "start_effect",
        "end_effect",
    ],
    effect_step=1.0,
)


def build_trip_features(trips: DataFrame) -> DataFrame:
    """Build the input features for all three models, deduplicated by row key.

    ``km`` is null for coordinates outside the service area, and ``recorded_age`` for out-of-range ages.
    """
    start = ("start_latitude", "start_longitude")
    end = ("end_latitude", "end_longitude")
    km = when(
        in_service_area(*start) & in_service_area(*end), distance_km(*start, *end)
    )
    age = expr("BIGINT(year(starttime)) - birth_year")
    recorded_age = when(age.between(MIN_RIDER_AGE, MAX_RIDER_AGE), age.cast("int"))
    return deduplicate_by_row_key(
        trips,
        *ROUTE_KEYS,
        "starttime",
        "duration_seconds",
        "usertype",
        "gender",
        km.alias("km"),
        recorded_age.alias("recorded_age"),
    )


def _clip_and_round(value: Column, lower: int, upper: int) -> Column:
    return (
        when(value < lower, lower)
        .when(value > upper, upper)
        .otherwise(F.round(value, 2))
    )


def predict_durations(examples: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted_seconds``. The model is fitted on log duration, so this estimates the median."""
    seconds = _clip_and_round(exp("prediction"), MIN_TRIP_SECONDS, MAX_TRIP_SECONDS)
    return DURATION_MODEL.predict(examples, model_dir).withColumn(
        "predicted_seconds", seconds
    )


def predict_rider_types(examples: DataFrame, model_dir: str) -> DataFrame:
    """Add ``customer_probability`` (0.5 if the training set was empty) and ``predicted_usertype``."""
    return RIDER_TYPE_MODEL.predict(examples, model_dir).selectExpr(
        "*",
        "coalesce(round(prediction, 6), 0.5D) AS customer_probability",
        f"""IF(customer_probability >= {CUSTOMER_THRESHOLD}, 'Customer', 'Subscriber')
            AS predicted_usertype""",
    )


def predict_ages(examples: DataFrame, model_dir: str) -> DataFrame:
    """Add ``estimated_age``, falling back to ``DEFAULT_AGE`` if the training set was empty."""
    age = _clip_and_round(
        coalesce("prediction", lit(DEFAULT_AGE)), MIN_RIDER_AGE, MAX_RIDER_AGE
    )
    return RIDER_AGE_MODEL.predict(examples, model_dir).withColumn("estimated_age", age)


def duration_quality(scored: DataFrame, training: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the model and of a training-median baseline."""
    median = training.agg(percentile_approx("duration_seconds", 0.5)).scalar()
    return scored.withColumn("baseline", median).selectExpr(
        "count(*) AS trips",
        "avg(abs(predicted_seconds - actual_seconds)) AS mean_absolute_error",
        "avg(abs(baseline - actual_seconds)) AS baseline_mean_absolute_error",
    )


def rider_type_quality(scored: DataFrame) -> DataFrame:
    """Compute accuracy and ROC AUC over the scored trips with a known rider type."""
    labelled_df = scored.filter("usertype <> 'Unknown'").withColumn(
        "label", expr("DOUBLE(usertype = 'Customer')")
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="customer_probability")
    auc = None if labelled_df.isEmpty() else evaluator.evaluate(labelled_df)
    return labelled_df.selectExpr(
        "count(*) AS trips",
        "avg(DOUBLE(predicted_usertype = usertype)) AS accuracy",
        "greatest(avg(label), 1 - avg(label)) AS baseline_accuracy",
    ).withColumn("area_under_roc", lit(auc).cast("double"))


def age_quality(scored: DataFrame, training: DataFrame) -> DataFrame:
    """Compute the RMSE of the model and of a training-mean baseline over trips with a recorded age."""
    mean = training.agg(avg("recorded_age")).scalar()
    return scored.withColumn("baseline", mean).selectExpr(
        "count(recorded_age) AS trips",
        "sqrt(avg(pow(estimated_age - recorded_age, 2))) AS root_mean_squared_error",
        "sqrt(avg(pow(baseline - recorded_age, 2))) AS baseline_root_mean_squared_error",
    )
