"""Spark execution helpers: Arrow-based transforms, materialized intermediate results and skewed joins."""

import gc
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, pmod, xxhash64
from pyspark.sql.types import StructType

from spokehouse.operators.tuning import task_count
from spokehouse.sources.workspace import materialize

# The arrays derived from a batch of text use roughly 20x the memory of the batch itself.
BATCH_BYTES = 2 << 20

_ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_IMPORT_ROOT = str(Path(__file__).resolve().parents[2])


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size if unset, and let Python workers import this package from a source checkout."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if _IMPORT_ROOT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, _IMPORT_ROOT])


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``function`` to each partition as an iterator of small Arrow batches."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        # An executor keeps several idle workers, each of which would otherwise retain its freed buffers.
        pa.default_memory_pool().release_unused()

    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(process_partition, schema)


def map_batches(
    rows: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``function`` to each Arrow batch of ``rows``."""
    return map_partitions(rows, lambda batches: map(function, batches), schema)


def map_columns(
    function: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``function`` to ``columns`` as an Arrow UDF and return the resulting column."""
    prepare_workers(SparkSession.active())
    # The lambda hides the function's type hints, which Spark would otherwise use to infer the UDF type.
    return arrow_udf(lambda *arrays: function(*arrays), return_type)(*columns)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup, so each write in the block deletes its shuffle files on completion."""
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)


@contextmanager
def planning_once(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable adaptive query execution, which re-records the plan and metrics after every stage."""
    previous_value = spark.conf.get(_ADAPTIVE_SETTING)
    spark.conf.set(_ADAPTIVE_SETTING, "false")
    try:
        yield
    finally:
        spark.conf.set(_ADAPTIVE_SETTING, previous_value)


def release_finished_jobs(spark: SparkSession) -> None:
    """Free the memory held by finished jobs. Call this periodically in long-running loops.

    A job's plan and broadcasts are retained until Python, and then the JVM, garbage-collects its DataFrames.
    The JVM is notified of Python's collection with a delay, so some memory is only freed by the next call.
    """
    gc.collect()
    spark._jvm.System.gc()
    pa.default_memory_pool().release_unused()


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared directory and delete the shuffle files used to compute them."""
    with releasing_shuffles(rows.sparkSession):
        return materialize(rows)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows``, whose keys may be arbitrarily skewed, to a ``lookup`` table with one row per key.

    The rows of each key are spread across all tasks by a hash of ``salt_by``, and the lookup row is
    replicated only for the salt values that occur with that key. ``rows`` is scanned twice.
    """
    salted_rows = rows.withColumn(
        "salt", pmod(xxhash64(salt_by), task_count(rows.sparkSession))
    )
    salted_lookup = (
        salted_rows.select(*join_keys, "salt").distinct().join(lookup, list(join_keys))
    )
    return salted_rows.join(salted_lookup, [*join_keys, "salt"], how).drop("salt")
