"""Compact the small files that incremental deliveries leave in the fact table."""

import math
from collections.abc import Iterator
from datetime import date
from itertools import accumulate, groupby, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_distinct,
    desc,
    expr,
    isnull,
    lit,
    sort_array,
    struct,
)

from spokehouse.functions.clock import truncate_to_interval
from spokehouse.operators.facts import (
    MONTH_KEYS,
    enrich_trips,
    filter_valid_trips,
    with_month_keys,
)
from spokehouse.operators.tuning import (
    union_single_partitions,
    separate_union_tasks,
    unsorted_writes,
)
from spokehouse.sources.tables import Table, file_name
from spokehouse.sources.workspace import materialize
from spokehouse.warehouse.models import sort_latest_first

ROWS_PER_FILE = 1_000_000
# Approximate number of rows a task sorts in memory. Larger output files are sorted one time period at a time.
ROWS_PER_TASK = 250_000
# Each task or period adds a separate scan to the query plan, so large tables are compacted in several commits.
TASKS_PER_COMMIT = 256
DELIVERY_MONTH_EXPR = "100 * year(loaded_at) + month(loaded_at)"


def partition_facts_by_delivery(records: DataFrame, as_of: date) -> DataFrame:
    """Return trip facts partitioned so that one write produces the same files as monthly deliveries would.

    Each delivery gets its own Spark partitions, in proportion to its row count.
    """
    trips_df = with_month_keys(filter_valid_trips(records))
    delivery_sizes = trips_df.groupBy(expr(DELIVERY_MONTH_EXPR)).count().collect()
    task_counts = {
        delivery: math.ceil(size / ROWS_PER_FILE) for delivery, size in delivery_sizes
    } or {0: 1}
    map_entries = ", ".join(
        f"{delivery}, array({first_task}, {count})"
        for (delivery, count), first_task in zip(
            task_counts.items(), accumulate(task_counts.values(), initial=0)
        )
    )
    assigned_df = trips_df.withColumn(
        "tasks", expr(f"map({map_entries})[{DELIVERY_MONTH_EXPR}]")
    )
    task_id = expr("tasks[0] + pmod(hash(starttime, file_row_number), tasks[1])")
    return enrich_trips(
        sort_latest_first(
            assigned_df.repartitionById(sum(task_counts.values()), task_id)
        ),
        as_of,
    )


def get_file_row_counts(table: Table) -> DataFrame:
    """Return one row per data ``file`` in the table, with its month and row ``count``."""
    return materialize(
        table.read()
        .withColumn("file", file_name())
        .groupBy(*MONTH_KEYS, "file")
        .count()
    )


def compact(table: Table) -> DataFrame:
    """Rewrite each month into the fewest files that ``max_rows_per_file`` allows, latest trip first.

    Months that are already compacted are skipped. Trip rows are not shuffled: each write task reads its
    rows directly from the source files. Even when a large month is split across many tasks, every file
    but the last is full. Returns the :func:`get_file_row_counts` result from before compaction.
    """
    limit = table.max_rows_per_file
    if not limit:
        raise ValueError(f"give {table.path} a max_rows_per_file to compact it to")
    files_df = get_file_row_counts(table)
    months = _find_months_to_compact(files_df, limit)
    large_months = [
        month for month in months if min(_row_count(month), limit) > ROWS_PER_TASK
    ]
    for tasks in _plan_commits(large_months, limit, task_rows=0):
        with unsorted_writes(table.spark):
            _replace_files(table, tasks, _read_sorted_by_period(table, tasks))
    small_months = [month for month in months if month not in large_months]
    rows_per_core = (
        sum(map(_row_count, small_months))
        // table.spark.sparkContext.defaultParallelism
    )
    for tasks in _plan_commits(small_months, limit, min(rows_per_core, ROWS_PER_TASK)):
        _replace_files(
            table,
            tasks,
            sort_latest_first(
                union_single_partitions([_read(table, spans) for spans in tasks])
            ),
        )
    return files_df


def build_compaction_report(table: Table, files_before: DataFrame) -> DataFrame:
    """Return each month's delivery count, file counts before and after compaction, and control totals."""
    before_df, after_df = (
        files_df.groupBy(*MONTH_KEYS).agg(F.count("*").alias(name))
        for name, files_df in (
            ("files_before", files_before),
            ("files_after", get_file_row_counts(table)),
        )
    )
    totals_df = (
        table.read()
        .groupBy(*MONTH_KEYS)
        .agg(
            expr(f"count(DISTINCT {DELIVERY_MONTH_EXPR}) AS deliveries"),
            F.count("*").alias("trip_count"),
            count_distinct("trip_id").alias("distinct_trip_ids"),
            F.sum("duration_seconds").alias("total_seconds"),
        )
    )
    return (
        totals_df.join(before_df, list(MONTH_KEYS))
        .join(after_df, list(MONTH_KEYS))
        .select(
            *MONTH_KEYS,
            "deliveries",
            "files_before",
            "files_after",
            "trip_count",
            "distinct_trip_ids",
            "total_seconds",
        )
    )


class _FileSpan(NamedTuple):
    """The row range ``[first, end)`` of a ``file`` that contains ``size`` rows."""

    file: str
    size: int
    first: int
    end: int


def _row_count(spans: list[_FileSpan]) -> int:
    return sum(span.end - span.first for span in spans)


def _find_months_to_compact(files_df: DataFrame, limit: int) -> list[list[_FileSpan]]:
    """Return the file spans of each month that has too many files or a file with over ``limit`` rows."""
    is_due = (F.count("*") > ceil(F.sum("count") / limit)) | (F.max("count") > limit)
    file_list = sort_array(collect_list(struct("file", "count")))
    months_df = (
        files_df.groupBy(*MONTH_KEYS)
        .agg(is_due.alias("is_due"), file_list.alias("files"))
        .filter("is_due")
    )
    return [
        [_FileSpan(file, size, 0, size) for file, size in month.files]
        for month in sorted(months_df.collect())
    ]


def _plan_commits(
    months: list[list[_FileSpan]], limit: int, task_rows: int
) -> Iterator[list[list[_FileSpan]]]:
    """Yield the tasks for each commit.

    A month is never split across commits. Small months are packed into shared tasks of up to ``task_rows`` rows.
    """
    chunk_size = max(task_rows // limit, 1) * limit
    tasks = []
    for month in sorted(months, key=_row_count, reverse=True):
        for spans in _cut(month, chunk_size):
            if tasks and _row_count(tasks[-1] + spans) <= task_rows:
                tasks[-1] += spans
            else:
                tasks.append(spans)
        if (
            sum(math.ceil(_row_count(spans) / ROWS_PER_TASK) for spans in tasks)
            >= TASKS_PER_COMMIT
        ):
            yield tasks
            tasks = []
    if tasks:
        yield tasks


def _cut(spans: list[_FileSpan], chunk_size: int) -> Iterator[list[_FileSpan]]:
    """Split ``spans`` into chunks of exactly ``chunk_size`` rows, followed by any remainder."""
    chunk, capacity = [], chunk_size
    for file, size, first, end in spans:
        while first < end:
            num_rows = min(end - first, capacity)
            chunk.append(_FileSpan(file, size, first, first + num_rows))
            first = first + num_rows
            capacity = capacity - num_rows
            if not capacity:
                yield chunk
                chunk, capacity = [], chunk_size
    if chunk:
        yield chunk


def _replace_files(
    table: Table, tasks: list[list[_FileSpan]], compacted_df: DataFrame
) -> None:
    with separate_union_tasks(table.spark):
        table.replace_files(
            sorted({span.file for spans in tasks for span in spans}), compacted_df
        )


def _read_sorted_by_period(table: Table, tasks: list[list[_FileSpan]]) -> DataFrame:
    """Read each task's rows latest first, sorting one period at a time. Each task must cover a single month."""
    return union_single_partitions(
        [
            union_single_partitions(
                [
                    sort_latest_first(_read(table, spans, period).coalesce(1))
                    for period in periods
                ]
            )
            for spans, periods in zip(
                tasks, _plan_period_filters(table, tasks), strict=True
            )
        ]
    )


def _plan_period_filters(
    table: Table, tasks: list[list[_FileSpan]]
) -> list[list[Column]]:
    """Return filters that split each task into periods of about ``ROWS_PER_TASK`` rows.

    Periods are aligned to minute boundaries and ordered latest first.
    """
    start_time_dfs = [
        _read(table, spans).select(lit(task_id).alias("task"), "starttime", "trip_day")
        for task_id, spans in enumerate(tasks)
    ]
    running_total = F.sum("trips").over(
        Window.partitionBy("task").orderBy(desc("minute"))
    )
    with separate_union_tasks(table.spark):
        periods = (
            union_single_partitions(start_time_dfs)
            .groupBy(
                "task", truncate_to_interval("starttime", 1).alias("minute"), "trip_day"
            )
            .agg(F.count("*").alias("trips"))
            .withColumn("period", ceil(running_total / ROWS_PER_TASK))
            .groupBy("task", "period")
            .agg(
                F.min("minute").cast("string").alias("start"),
                F.min("trip_day").alias("first_day"),
                F.max("trip_day").alias("last_day"),
            )
            .collect()
        )
    return [
        _build_period_filters(list(group))
        for _, group in groupby(sorted(periods), key=lambda period: period.task)
    ]


def _build_period_filters(periods: list[Row]) -> list[Column]:
    """Build one filter per period. Every row matches exactly one; a null ``starttime`` matches the last."""
    lower_bounds = [
        expr(f"(starttime >= TIMESTAMP_NTZ '{period.start}') IS TRUE")
        for period in periods[:-1]
    ]
    # Spark does not push TIMESTAMP_NTZ predicates down to Parquet. The trip_day filter enables page skipping.
    return [
        started
        & ~ended
        & (
            col("trip_day").between(period.first_day, period.last_day)
            | isnull("trip_day")
        )
        for period, (ended, started) in zip(
            periods, pairwise([lit(False), *lower_bounds, lit(True)])
        )
    ]


def _read(
    table: Table, spans: list[_FileSpan], period_filter: Column | None = None
) -> DataFrame:
    df = table.read_files([span.file for span in spans])
    # Apply the period filter first: predicates are not pushed down past a filter on the file name.
    if period_filter is not None:
        df = df.filter(period_filter)
    for file, size, first, end in spans:
        if end - first < size:
            df = df.filter(
                col("_metadata.row_index").between(first, end - 1)
                | (file_name() != file)
            )
    return df
