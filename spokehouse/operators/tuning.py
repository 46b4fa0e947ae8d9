"""Spark performance tuning helpers. They affect execution only, never results."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MIN_TASKS = 8
MAX_CONCURRENT_ACTIONS = 8

_UNION_PARTITIONING_CONF = "spark.sql.unionOutputPartitioning"
_MAX_CONCURRENT_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

Result = TypeVar("Result")


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks that a large shuffle is distributed across."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism, MIN_TASKS)


def repartition_small_input(
    df: DataFrame, source_df: DataFrame | None = None
) -> DataFrame:
    """Repartition input from a few small files across all cores before expensive per-row work.

    Input with at least two splits per core is returned unchanged, so large tables are not shuffled. If
    ``df`` is not a plain scan, pass the underlying scan as ``source_df``.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = (df if source_df is None else source_df).rdd.getNumPartitions()
    # Spark divides even a small file into one split per core, and most of those contain no row group.
    return df.repartition(num_cores) if num_splits < 2 * num_cores else df


def with_optimizer_barrier(df: DataFrame) -> DataFrame:
    """Pass ``df`` unchanged through a generator that blocks predicate pushdown and column pruning.

    This saves work in two cases. A pushed-down filter on an expensive column would recompute it. And
    multiple consumers of an aggregate reuse its shuffle only if their plans for it remain identical.
    """
    return df.selectExpr("inline(array(struct(*)))")


def union_single_partitions(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union ``dfs`` as one partition each, without a shuffle. Execute within :func:`separate_union_tasks`."""
    if len(dfs) == 1:
        return dfs[0].coalesce(1)
    # Build a balanced tree, because Spark reanalyses the whole plan on every union.
    mid = len(dfs) // 2
    return union_single_partitions(dfs[:mid]).union(union_single_partitions(dfs[mid:]))


@contextmanager
def separate_union_tasks(spark: SparkSession) -> Iterator[None]:
    """Give each union input its own tasks. By default, Spark runs all single-partition inputs in one task."""
    previous_value = spark.conf.get(_UNION_PARTITIONING_CONF)
    spark.conf.set(_UNION_PARTITIONING_CONF, "false")
    try:
        yield
    finally:
        spark.conf.set(_UNION_PARTITIONING_CONF, previous_value)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Skip Spark's default pre-write sort for tasks that each write a single table partition."""
    previous_value = spark.conf.get(_MAX_CONCURRENT_WRITERS_CONF)
    # A task falls back to sorting once it has opened this many partition writers.
    spark.conf.set(_MAX_CONCURRENT_WRITERS_CONF, "2")
    try:
        yield
    finally:
        spark.conf.set(_MAX_CONCURRENT_WRITERS_CONF, previous_value)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that none waits for another's straggler tasks."""
    with_caller_context = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [pool.submit(with_caller_context(action)) for action in actions]
        return [future.result() for future in futures]
