"""Skew-resistant ordered window functions.

A window sends all rows of a key to one task. When a key has more rows than the per-task target,
:func:`scan_by_key` splits it into consecutive slices, evaluates the window within each slice and
merges in a one-row aggregate of each other slice. Both paths produce the same results.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    floor,
    greatest,
    lead,
    min_by,
    sort_array,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from spokehouse.operators.tuning import with_optimizer_barrier, task_count
from spokehouse.sources.workspace import checkpoint

# Keys with at most this many rows are never worth splitting.
SMALL_KEY_ROWS = 10_000
# Slices are much smaller than the per-task target so that they distribute evenly across tasks.
SLICES_PER_TASK = 8
SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class ScanFunction:
    """A window function over ``value``, its per-slice aggregate, and a function to merge their results."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def _frame_preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def max_preceding(value: Column) -> ScanFunction:
    """Return a scan function for the maximum ``value`` in the preceding rows, or null if there is none."""
    return ScanFunction(
        value,
        over=lambda column, window: F.max(column).over(_frame_preceding_rows(window)),
        summary=lambda column, sort_key: F.max(column),
        merge=greatest,
    )


def count_preceding(condition: Column) -> ScanFunction:
    """Return a scan function that counts the preceding rows matching ``condition``."""
    return ScanFunction(
        condition.cast("long"),
        over=lambda column, window: zeroifnull(
            F.sum(column).over(_frame_preceding_rows(window))
        ),
        summary=lambda column, sort_key: F.sum(column),
        merge=lambda slice_count, offset: slice_count + zeroifnull(offset),
    )


def next_value(value: Column) -> ScanFunction:
    """Return a scan function for the next row's ``value`` (null on the last row). Values must be non-null."""
    return ScanFunction(
        value,
        over=lambda column, window: lead(column).over(window),
        summary=min_by,
        merge=coalesce,
    )


def scan_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scan_functions: Mapping[str, ScanFunction],
) -> DataFrame:
    """Deduplicate ``df`` and evaluate ``scan_functions`` per key, ordered by ``order_by``.

    Keys must not be null. Row counts per key are computed eagerly, which triggers a Spark job.
    """
    total, max_key_rows = (
        df.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
    )
    rows_per_task = max((total or 0) // task_count(df.sparkSession), SMALL_KEY_ROWS)
    if (max_key_rows or 0) <= rows_per_task:
        # Without skewed keys, deduplication and the window can share one shuffle.
        return _scan_with_window(
            df.repartition(*keys).distinct(), keys, order_by, scan_functions
        )

    rows_per_slice = math.ceil(rows_per_task / SLICES_PER_TASK)
    # The barrier lets both consumers reuse one shuffle. It also stops Spark from tracing the join key
    # back through the binary search for the slice, which takes time exponential in the number of steps.
    sliced_df = with_optimizer_barrier(
        _with_slices(df, keys, order_by, total, rows_per_slice).distinct()
    )
    cross_slice_window = Window.partitionBy(*keys).orderBy("slice")
    sort_key = struct(*order_by)
    cross_slice_df = (
        sliced_df.filter("is_cut")
        .groupBy(*keys, "slice")
        .agg(
            *(
                func.summary(func.value, sort_key).alias(name)
                for name, func in scan_functions.items()
            )
        )
        .withColumns(
            {
                f"{name}_outside": func.over(col(name), cross_slice_window)
                for name, func in scan_functions.items()
            }
        )
        .drop(*scan_functions)
    )
    merged_cols = (
        func.merge(col(name), col(f"{name}_outside")).alias(name)
        for name, func in scan_functions.items()
    )
    # Safe to broadcast: at most two aggregate rows per split point, and only a few split points per task.
    return (
        _scan_with_window(sliced_df, [*keys, "slice"], order_by, scan_functions)
        .join(broadcast(cross_slice_df), [*keys, "slice"], "left")
        .select(*df.columns, *merged_cols)
    )


def _scan_with_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scan_functions: Mapping[str, ScanFunction],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {name: func.over(func.value, window) for name, func in scan_functions.items()}
    )


def _with_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    total: int,
    rows_per_slice: int,
) -> DataFrame:
    """Add ``is_cut`` and a ``slice`` index that increases about every ``rows_per_slice`` rows of a key.

    Sampling only selects the split points. No rows are dropped, and any split points give the same results.
    """
    sort_key = struct(*order_by)
    samples_per_slice = min(SAMPLES_PER_SLICE, rows_per_slice)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("position"))
    split_points_df = checkpoint(
        df.select(*keys, sort_key.alias("position"))
        .sample(samples_per_slice / rows_per_slice, seed=0)
        .withColumn("stretch", floor(row_number / samples_per_slice))
        .filter("stretch > 0")
        .groupBy(*keys, "stretch")
        .agg(F.min("position").alias("cut"))
        .groupBy(*keys)
        .agg(sort_array(collect_set("cut")).alias("cuts"))
    )
    # Safe to broadcast: about total / rows_per_slice split points, a few per task for any input size.
    sliced_df = df.join(broadcast(split_points_df), list(keys), "left")
    sliced_df = sliced_df.selectExpr("*", "cuts IS NOT NULL AS is_cut", "0 AS slice")
    # Binary search for the number of split points at or before the row.
    for power in reversed(range((2 * total // rows_per_slice).bit_length())):
        candidate = col("slice") + 2**power
        is_reached = try_element_at("cuts", candidate) <= sort_key
        sliced_df = sliced_df.withColumn(
            "slice", when(is_reached, candidate).otherwise(col("slice"))
        )
    return sliced_df.drop("cuts")
