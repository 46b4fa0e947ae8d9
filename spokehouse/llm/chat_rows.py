"""Group conversations stored as one row per turn into arrays of bounded length."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    expr,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from spokehouse.operators.tuning import task_count

_MAX_BUCKET_ID = 2**63 - 1


def group_conversation_parts(
    df: DataFrame,
    *,
    turns_per_part: int = 64,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per conversation part: ``conv_id``, ``part``, ``turns`` (role, text) and ``is_spread``.

    Each part holds up to ``turns_per_part`` turns, and ``part`` is its sort key within the conversation.
    A conversation's parts share one partition unless it is skewed, with more rows than the average per
    task. Skewed conversations are distributed across partitions and flagged with ``is_spread``.

    Turns are ordered by the integer ``turn_col``, then by role and text, with nulls last. Text is never
    truncated, null roles and texts are preserved, and duplicate rows are kept as separate turns. Rows with
    a null id form one conversation, other columns are ignored, and empty input produces empty output.
    """
    if turns_per_part < 1:
        raise ValueError("a part needs a turn at least")
    turns = df.select(id_col, turn_col, role_col, text_col).toDF(
        "conv_id", "turn", "role", "text"
    )
    is_skewed = _is_skewed(turns, turns_per_part)
    turn_bucket = expr(f"coalesce(turn DIV {turns_per_part}, {_MAX_BUCKET_ID})")
    bucket_window = Window.partitionBy("conv_id", "lane").orderBy(
        *map(asc_nulls_last, ("turn", "role", "text"))
    )
    return (
        turns.withColumn("lane", when(is_skewed, turn_bucket).otherwise(0))
        .withColumn("number", row_number().over(bucket_window) - 1)
        .groupBy("conv_id", "lane", expr(f"number DIV {turns_per_part}").alias("place"))
        .agg(sort_array(collect_list(struct("number", "role", "text"))).alias("turns"))
        .select(
            "conv_id",
            struct("lane", "place").alias("part"),
            transform("turns", lambda turn: turn.dropFields("number")).alias("turns"),
            is_skewed.alias("is_spread"),
        )
    )


def _is_skewed(turns: DataFrame, min_threshold: int) -> Column:
    """Flag conversations with more rows than both the average per task and ``min_threshold``.

    There are fewer such conversations than tasks, so their ids are safe to collect to the driver.
    """
    threshold = max(turns.count() // task_count(turns.sparkSession), min_threshold)
    skewed_ids = [
        row.conv_id
        for row in turns.groupBy("conv_id")
        .count()
        .filter(f"count > {threshold}")
        .collect()
    ]
    non_null_ids = [conv_id for conv_id in skewed_ids if conv_id is not None]
    return when(col("conv_id").isNull(), None in skewed_ids).otherwise(
        col("conv_id").isin(non_null_ids)
    )
