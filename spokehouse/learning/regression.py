"""Trip-level regression trained on pre-aggregated rows.

Each trip is described by a few discretised features. Trips are grouped by those features, and the
regression is fitted to the groups, weighted by trip count. This gives the same fit as training on
individual trips, but the solver iterates over a table whose size does not depend on the trip count.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from spokehouse.sources.folders import HadoopFolder
from spokehouse.sources.workspace import checkpoint

# Labels are summed in fixed point (millionths) so that sums do not depend on row order.
LABEL_SCALE = 1_000_000
# Pseudo-count that shrinks each station's mean label towards the global mean.
PRIOR_TRIPS = 20
L2_PENALTY = 1e-4
SIDES = ("start", "end")

_EFFECTS_SCHEMA = "side STRING, station_id STRING, trips BIGINT, excess DOUBLE"


@dataclass(frozen=True)
class TripRegression:
    """A generalised linear model whose label, features and terms are SQL expressions.

    ``traits`` defines the discretised features. ``terms`` are numeric or boolean expressions over
    them, with nulls treated as 0. Terms can also use ``start_effect`` and ``end_effect``: station
    target encodings, expressed as the offset from the global mean in units of ``effect_step``.
    """

    label: str
    family: str
    traits: Mapping[str, str]
    terms: Sequence[str]
    effect_step: float

    def train(self, trips: DataFrame, model_dir: str) -> None:
        """Fit the model to labelled ``trips`` and save it to a new directory, ``model_dir``."""
        examples = self._described(trips).withColumn(
            "units", expr(f"CAST(({self.label}) * {LABEL_SCALE} AS DECIMAL(18, 0))")
        )
        num_trips, scaled_label_sum = examples.agg(count("*"), F.sum("units")).first()
        mean_label = (
            float(scaled_label_sum) / LABEL_SCALE / num_trips if num_trips else None
        )
        if num_trips:
            self._station_effects(examples, mean_label).write.parquet(
                f"{model_dir}/station_effects"
            )
            # Use leave-one-out encoding so that target leakage does not overweight the station effects.
            own_excess = f"DOUBLE(units) / {LABEL_SCALE} - {mean_label!r}D"
            aggregated_df = (
                self._with_effects(
                    examples, model_dir, own_trips=1, own_excess=own_excess
                )
                .groupBy(*self.traits, *(f"{side}_effect" for side in SIDES))
                .agg(
                    expr("DOUBLE(count(*)) AS weight"),
                    expr(f"DOUBLE(sum(units)) / {LABEL_SCALE} / count(*) AS label"),
                )
            )
            estimator = GeneralizedLinearRegression(
                family=self.family, weightCol="weight", regParam=L2_PENALTY
            )
            training_df = checkpoint(
                self._with_features(aggregated_df).select("features", "label", "weight")
            )
            estimator.fit(training_df).save(f"{model_dir}/regression")
        summary = json.dumps({"trips": num_trips, "mean_label": mean_label})
        HadoopFolder(trips.sparkSession, model_dir).publish_text(
            "training.json", summary
        )

    def predict(self, trips: DataFrame, model_dir: str) -> DataFrame:
        """Add the saved model's ``prediction``, which is null if the training set was empty."""
        summary = json.loads(
            HadoopFolder(trips.sparkSession, model_dir).read_text("training.json")
        )
        if not summary["trips"]:
            return trips.withColumn("prediction", lit(None).cast("double"))
        model = GeneralizedLinearRegressionModel.load(f"{model_dir}/regression")
        encoded_df = self._with_effects(self._described(trips), model_dir)
        return model.transform(self._with_features(encoded_df)).select(
            *trips.columns, "prediction"
        )

    def _described(self, trips: DataFrame) -> DataFrame:
        return trips.withColumns(
            {name: expr(feature_sql) for name, feature_sql in self.traits.items()}
        )

    @staticmethod
    def _station_effects(examples: DataFrame, mean_label: float) -> DataFrame:
        stack_args = ", ".join(f"'{side}', {side}_station_id" for side in SIDES)
        return (
            examples.selectExpr(
                f"stack({len(SIDES)}, {stack_args}) AS (side, station_id)", "units"
            )
            .groupBy("side", "station_id")
            .agg(
                count("*").alias("trips"),
                expr(
                    f"DOUBLE(sum(units)) / {LABEL_SCALE} - count(*) * {mean_label!r}D AS excess"
                ),
            )
        )

    def _with_effects(
        self,
        trips: DataFrame,
        model_dir: str,
        own_trips: int = 0,
        own_excess: str = "0",
    ) -> DataFrame:
        effects = trips.sparkSession.read.schema(_EFFECTS_SCHEMA).parquet(
            f"{model_dir}/station_effects"
        )
        smoothed_effect = (
            f"(excess - ({own_excess})) / (trips + {PRIOR_TRIPS - own_trips})"
        )
        binned_effect = expr(
            f"coalesce(INT(rint({smoothed_effect} / {self.effect_step}D)), 0)"
        )
        for side in SIDES:
            side_effects_df = effects.filter(f"side = '{side}'")
            side_effects_df = side_effects_df.selectExpr(
                f"station_id AS {side}_station_id", "trips", "excess"
            )
            trips = trips.join(side_effects_df, f"{side}_station_id", "left")
            trips = trips.withColumn(f"{side}_effect", binned_effect).drop(
                "trips", "excess"
            )
        return trips

    def _with_features(self, df: DataFrame) -> DataFrame:
        terms_sql = ", ".join(f"coalesce(DOUBLE({term}), 0)" for term in self.terms)
        return df.withColumn("features", array_to_vector(expr(f"array({terms_sql})")))
