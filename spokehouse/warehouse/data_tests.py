"""Declarative data quality tests for the warehouse models, and a runner that reports their results."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import ClassVar, NamedTuple
from uuid import uuid4

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, isnull, lit, posexplode, when

from spokehouse.operators.tuning import with_optimizer_barrier, run_concurrently
from spokehouse.sources.tables import Table
from spokehouse.sources.workspace import materialize

log = logging.getLogger(__name__)

Models = Mapping[str, DataFrame]

REPORT_SCHEMA = pa.schema(
    {
        "test_name": pa.string(),
        "model": pa.string(),
        "column_name": pa.string(),
        "failures": pa.int64(),
        "status": pa.string(),
        "failing_rows": pa.string(),
        "error": pa.string(),
    }
)
SIZE_SCHEMA = pa.schema(
    {"model": pa.string(), "row_count": pa.int64(), "weight": pa.int64()}
)

_TEST_EXECUTION_ERRORS = (KeyError, PySparkException, Py4JJavaError)


@dataclass(frozen=True)
class DataTest(ABC):
    """An expectation on one column of a model, evaluated from its value counts."""

    name: ClassVar[str]
    # Whether to count one failure per failing row (True) or per distinct failing value (False).
    counts_rows: ClassVar[bool] = True
    model: str
    column: str

    def value(self) -> Column:
        """Return the string expression whose values are counted; null for rows that cannot fail."""
        return col(self.column).cast("string")

    def offending(self, counts_df: DataFrame, models: Models) -> DataFrame:
        """Return the rows of ``counts_df`` whose ``value`` and ``count`` violate the expectation."""
        return counts_df

    @abstractmethod
    def failing_rows(self, model_df: DataFrame, violations_df: DataFrame) -> DataFrame:
        """Return one row per failure."""


@dataclass(frozen=True)
class NotNull(DataTest):
    """Fails for every row where the column is null."""

    name = "not_null"

    def value(self) -> Column:
        return when(isnull(self.column), "missing")

    def failing_rows(self, model_df: DataFrame, violations_df: DataFrame) -> DataFrame:
        return model_df.filter(isnull(self.column))


@dataclass(frozen=True)
class Unique(DataTest):
    """Fails once for each duplicated value."""

    name = "unique"
    counts_rows = False

    def offending(self, counts_df: DataFrame, models: Models) -> DataFrame:
        return counts_df.filter("count > 1")

    def failing_rows(self, model_df: DataFrame, violations_df: DataFrame) -> DataFrame:
        value = col("value").cast(model_df.schema[self.column].dataType)
        return violations_df.select(value.alias(self.column), "count")


@dataclass(frozen=True)
class Relationship(DataTest):
    """Fails for every row whose foreign key has no match in the parent model."""

    name = "relationships"
    parent: str
    parent_column: str

    def offending(self, counts_df: DataFrame, models: Models) -> DataFrame:
        parent_keys_df = models[self.parent].select(
            col(self.parent_column).cast("string").alias("value")
        )
        return counts_df.join(parent_keys_df.distinct(), "value", "anti")

    def failing_rows(self, model_df: DataFrame, violations_df: DataFrame) -> DataFrame:
        return model_df.join(
            violations_df.selectExpr("value AS orphan"),
            self.value() == col("orphan"),
            "semi",
        )


# Several of these are known to fail on real feeds: reversed timestamps give a null duration, stations have
# one row per variant, and copied files duplicate trip IDs. The hourly view has no arrivals column to test.
DECLARED_TESTS = (
    NotNull("staged", "tripduration"),
    NotNull("staged", "starttime"),
    NotNull("stations", "station_id"),
    Unique("stations", "station_id"),
    NotNull("facts", "trip_id"),
    Unique("facts", "trip_id"),
    NotNull("facts", "starttime"),
    NotNull("facts", "start_station_id"),
    Relationship("facts", "start_station_id", "stations", "station_id"),
    Relationship("facts", "end_station_id", "stations", "station_id"),
    NotNull("bikes", "bikeid"),
    Unique("bikes", "bikeid"),
    NotNull("bikes", "total_trips"),
    NotNull("hourly", "station_id"),
    NotNull("hourly", "departures"),
    NotNull("hourly", "arrivals"),
    NotNull("routes", "start_station_id"),
    Relationship("routes", "start_station_id", "stations", "station_id"),
    NotNull("routes", "end_station_id"),
    Relationship("routes", "end_station_id", "stations", "station_id"),
    NotNull("routes", "trip_count"),
    NotNull("durations", "duration_bucket"),
    Unique("durations", "duration_bucket"),
    NotNull("durations", "trip_count"),
    NotNull("users", "usertype"),
    NotNull("users", "total_trips"),
)


class Tested(NamedTuple):
    report: DataFrame
    sizes: DataFrame


def _build_report_row(
    test: DataTest, status: str, **details: object
) -> dict[str, object]:
    test_fields = {
        "test_name": test.name,
        "model": test.model,
        "column_name": test.column,
    }
    return {**test_fields, "status": status, **details}


def _find_failing_values(
    name: str, tests: Sequence[DataTest], models: Models, weight: str
) -> DataFrame:
    """Find the failing values per ``test`` index in one scan. An extra, final index holds the model's size."""
    values = array(*(test.value() for test in tests), lit("any"))
    counts_df = with_optimizer_barrier(
        models[name]
        .select(
            posexplode(values).alias("test", "value"),
            expr(f"BIGINT({weight}) AS weight"),
        )
        .filter("value IS NOT NULL")
        .groupBy("test", "value")
        .agg(count("*").alias("count"), F.sum("weight").alias("weight"))
    )
    violation_dfs = (
        test.offending(counts_df.filter(f"test = {index}"), models)
        for index, test in enumerate(tests)
    )
    return materialize(
        reduce(
            DataFrame.unionByName,
            violation_dfs,
            counts_df.filter(f"test = {len(tests)}"),
        )
    )


def _run_test_batch(
    name: str, tests: Sequence[DataTest], models: Models, weight: str, folder: str
) -> tuple[list[dict], dict]:
    """Run a batch of tests on one model, and return the report rows and the model's size."""
    violations_df = _find_failing_values(name, tests, models, weight)
    totals = violations_df.groupBy("test").agg(
        count("*"), F.sum("count"), F.sum("weight")
    )
    totals = {index: metrics for index, *metrics in totals.collect()}
    report_rows = []
    for index, test in enumerate(tests):
        if index in totals:
            value_count, row_count, _ = totals[index]
            path = f"{folder}/{test.name}_{test.model}_{test.column}"
            test.failing_rows(
                models[name], violations_df.filter(f"test = {index}")
            ).write.parquet(path)
            failures = row_count if test.counts_rows else value_count
            report_rows.append(
                _build_report_row(test, "fail", failures=failures, failing_rows=path)
            )
        else:
            report_rows.append(_build_report_row(test, "pass", failures=0))
    _, row_count, total_weight = totals.get(len(tests), (0, 0, 0))
    return report_rows, {"model": name, "row_count": row_count, "weight": total_weight}


def _run_model_tests(
    name: str, tests: Sequence[DataTest], models: Models, weight: str, folder: str
) -> tuple[list[dict], dict]:
    """Run a model's tests as one batch. On error, retry each individually so one cannot block the others."""
    try:
        return _run_test_batch(
            name, tests, models, weight, f"{folder}/test_failures/{uuid4().hex}"
        )
    except _TEST_EXECUTION_ERRORS as error:
        log.exception("could not run %s", tests)
        if len(tests) > 1:
            report_rows = [
                _run_model_tests(name, [test], models, "1", folder)[0][0]
                for test in tests
            ]
        else:
            report_rows = [
                _build_report_row(
                    test, "error", error=f"{type(error).__name__}: {error}"
                )
                for test in tests
            ]
        return report_rows, {"model": name}


def run_tests(
    spark: SparkSession,
    models: Models,
    folder: str,
    tests: Sequence[DataTest] = DECLARED_TESTS,
    weights: Mapping[str, str] | None = None,
) -> Tested:
    """Run ``tests`` in one scan per model, then write and return the test report and model sizes.

    The report has one row per test, with a ``status`` of ``pass``, ``fail`` or ``error``. Failing rows are
    only fetched for failed tests, and are written to the Parquet path in ``failing_rows``. A model's size
    is its ``row_count`` and the sum of its expression in ``weights``; both are null if its batch errored.
    """
    report_rows = []
    tests_by_model = {name: [] for name in models}
    for test in tests:
        if test.model in models and test.column in models[test.model].columns:
            tests_by_model[test.model].append(test)
        else:
            report_rows.append(
                _build_report_row(test, "error", error="the model has no such column")
            )
    jobs = (
        partial(
            _run_model_tests,
            name,
            model_tests,
            models,
            (weights or {}).get(name, "1"),
            folder,
        )
        for name, model_tests in tests_by_model.items()
    )
    sizes = []
    for model_report_rows, size in run_concurrently(spark, *jobs):
        report_rows += model_report_rows
        sizes.append(size)

    def write_table(name: str, rows: list[dict], schema: pa.Schema) -> DataFrame:
        table = Table(spark, f"{folder}/{name}")
        table.replace(
            spark.createDataFrame(pa.Table.from_pylist(rows, schema)).coalesce(1)
        )
        return table.read()

    return Tested(
        write_table("test_report", report_rows, REPORT_SCHEMA),
        write_table("model_sizes", sizes, SIZE_SCHEMA),
    )
