"""Predict a trip's destination from its start station, rider type and start time.

The model is a lookup table of the top destinations per start station and trip context (``occasion``).
Stations with too few observed destinations are padded with the most popular destinations overall.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number

from spokehouse.functions.rules import case_when
from spokehouse.operators.facts import ROUTE_KEYS
from spokehouse.sources.workspace import materialize

PREDICTION_COLUMNS = ("first_guess", "second_guess", "third_guess")
TRIP_CONTEXT_RULES = [
    ("usertype = 'Customer'", "casual"),
    ("weekday(starttime) >= 5", "weekend"),
    ("hour(starttime) < 12", "morning"),
]
DEFAULT_TRIP_CONTEXT = "later"
# Pseudo-count that smooths each context's counts towards the station's overall destination distribution.
PRIOR_TRIPS = 50


def _get_top_destinations(scored: DataFrame, keys: list[str]) -> DataFrame:
    rank_window = Window.partitionBy(*keys).orderBy(desc("score"), "end_station_id")
    return (
        scored.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= len(PREDICTION_COLUMNS))
        .groupBy(*keys)
        .agg(
            expr(
                "sort_array(collect_list(struct(place, end_station_id))).end_station_id AS ends"
            )
        )
    )


def train(trips: DataFrame, model_dir: str) -> None:
    """Compute the top destinations from ``trips`` and save them to a new directory, ``model_dir``."""
    contexts = [*(name for _, name in TRIP_CONTEXT_RULES), DEFAULT_TRIP_CONTEXT]
    route_counts = materialize(
        trips.withColumn(
            "occasion", case_when(TRIP_CONTEXT_RULES, DEFAULT_TRIP_CONTEXT)
        )
        .groupBy(*ROUTE_KEYS)
        .agg(
            count("*").alias("trips"),
            *(expr(f"count_if(occasion = '{name}') AS {name}") for name in contexts),
        )
    )
    station_total = F.sum("trips").over(Window.partitionBy("start_station_id"))
    scored = (
        route_counts.withColumn("prior", PRIOR_TRIPS * col("trips") / station_total)
        .unpivot([*ROUTE_KEYS, "prior"], contexts, "occasion", "seen")
        .withColumn("score", expr("seen + prior"))
    )
    _get_top_destinations(scored, ["start_station_id", "occasion"]).write.parquet(
        f"{model_dir}/by_station"
    )
    (
        route_counts.groupBy("end_station_id")
        .agg(F.sum("trips").alias("trips"))
        .orderBy(desc("trips"), "end_station_id")
        .limit(len(PREDICTION_COLUMNS))
        .selectExpr(
            "sort_array(collect_list(struct(-trips, end_station_id))).end_station_id AS ends"
        )
        .write.parquet(f"{model_dir}/overall")
    )


def predict(trips: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's top three predictions in rank order, and the ``commonest_ends`` baseline."""
    reader = trips.sparkSession.read
    by_station = reader.parquet(f"{model_dir}/by_station")
    return (
        trips.withColumn(
            "occasion", case_when(TRIP_CONTEXT_RULES, DEFAULT_TRIP_CONTEXT)
        )
        .join(by_station, ["start_station_id", "occasion"], "left")
        .withColumn("commonest_ends", reader.parquet(f"{model_dir}/overall").scalar())
        .withColumn(
            "ends", expr("array_union(coalesce(ends, array()), commonest_ends)")
        )
        .selectExpr(
            *trips.columns,
            *(
                f"get(ends, {index}) AS {column}"
                for index, column in enumerate(PREDICTION_COLUMNS)
            ),
            "commonest_ends",
        )
    )


def quality(scored: DataFrame) -> DataFrame:
    """Compute the top-3 hit rate of the model and of a most-popular-destinations baseline."""
    return scored.selectExpr(
        "count(*) AS trips",
        f"avg(IF(end_station_id IN ({', '.join(PREDICTION_COLUMNS)}), 1, 0)) AS hit_rate",
        "avg(IF(array_contains(commonest_ends, end_station_id), 1, 0)) AS baseline_hit_rate",
    )
