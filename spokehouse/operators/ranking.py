"""Compute ranks and exact quantiles from value counts instead of sorting all rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from spokehouse.operators.tuning import with_optimizer_barrier

TIE_SALT_BUCKETS = 16


def with_ranks(df: DataFrame, rank_metrics: Mapping[str, str]) -> DataFrame:
    """Add a rank column per ``{name: metric}``: one plus the number of rows with a greater metric.

    A plain ``rank()`` would sort all rows in one task. This sorts only the distinct values of each
    metric, along with their row counts. Metrics must be non-null, non-negative integers such as
    counts: if they sum to N, they have at most sqrt(2 N) + 1 distinct values.
    """
    stack_args = ", ".join(
        f"'{name}', BIGINT({metric})" for name, metric in rank_metrics.items()
    )
    score_window = Window.partitionBy("ranking").orderBy(desc("score"))
    rank_lookup = with_optimizer_barrier(
        with_optimizer_barrier(df)
        .selectExpr(f"stack({len(rank_metrics)}, {stack_args}) AS (ranking, score)")
        .groupBy("ranking", "score")
        .agg(count("*").alias("holders"))
        .withColumn("rank", F.sum("holders").over(score_window) - col("holders") + 1)
    )
    # Many rows can tie. Salt the join key to avoid skew if the lookup is too large to broadcast.
    rank_lookup = rank_lookup.withColumn(
        "salt", expr(f"explode(sequence(0, {TIE_SALT_BUCKETS - 1}))")
    )
    ranked = df.withColumn("salt", expr(f"pmod(hash(*), {TIE_SALT_BUCKETS})"))
    for name, metric in rank_metrics.items():
        # Grouping tells Spark the join keys are unique, so it can prune the join if the rank is unused.
        grouped_ranks = rank_lookup.filter(f"ranking = '{name}'").groupBy(
            expr(f"score AS {metric}"), "salt"
        )
        ranked = ranked.join(
            grouped_ranks.agg(F.max("rank").alias(name)), [metric, "salt"], "left"
        )
    return ranked.drop("salt")


def with_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Add each group's exact ``{name: percent}`` percentiles to a histogram with a ``count`` column.

    Uses the nearest-rank method: the value at that percent of the group's ascending positions,
    rounded up. The cost per group depends on its number of distinct values, not their frequency.
    """
    group_window = Window.partitionBy(*keys)
    cumulative_counts = histogram.withColumns(
        {
            "so_far": F.sum("count").over(group_window.orderBy(value_col)),
            "in_all": F.sum("count").over(group_window),
        }
    )
    return cumulative_counts.withColumns(
        {
            name: expr(
                f"min(IF(100 * so_far >= {percent} * in_all, {value_col}, NULL))"
            ).over(group_window)
            for name, percent in percentiles.items()
        }
    ).drop("so_far", "in_all")
