"""Build the full warehouse from raw data, resume an interrupted build, or open an existing warehouse."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, when, xxhash64

from spokehouse.operators.staging import staged_trips
from spokehouse.operators.stations import build_station_dimension
from spokehouse.operators.tuning import run_concurrently, repartition_small_input
from spokehouse.sources.feeds import RAW_TRIPS
from spokehouse.sources.tables import Table
from spokehouse.warehouse.data_tests import run_tests
from spokehouse.warehouse.models import (
    fact_table,
    facts_by_month,
    publish_views,
    staged_table,
    station_table,
)

log = logging.getLogger(__name__)

TABLES = {"staged": staged_table, "facts": fact_table, "stations": station_table}
# Per model, a SQL expression for the number of trips (visits, for stations) that one row represents.
TRIP_COUNT_EXPRS = {
    "staged": "1",
    "facts": "1",
    "stations": "total_trip_activities",
    "bikes": "total_trips",
    "hourly": "departures",
    "routes": "trip_count",
    "durations": "trip_count",
    "users": "hourly_trips",
}


@dataclass(frozen=True)
class Warehouse:
    """The eight models keyed by name, their data test report, and their sizes at test time."""

    models: Mapping[str, DataFrame]
    test_report: DataFrame
    sizes: DataFrame

    def summary(self) -> DataFrame:
        """Return one row per model with its materialization, row count and trip total."""
        materialization = when(col("model").isin(*TABLES), "table").otherwise("view")
        return self.sizes.select(
            "model",
            materialization.alias("materialization"),
            "row_count",
            col("weight").alias("trip_total"),
        )


def _input_fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the file metadata under ``path`` to detect added, removed or rewritten files. Reads no content."""
    files_df = spark.read.format("binaryFile").load(path)
    fingerprint = bit_xor(xxhash64("path", "length", "modificationTime"))
    return str(files_df.agg(fingerprint).first()[0])


def _write_if_stale(
    table: Table, build_df: Callable[[], DataFrame], **lineage: object
) -> None:
    """Overwrite the table unless its commit metadata already matches ``lineage``."""
    if all(table.note(key) == value for key, value in lineage.items()):
        log.info("%s is up to date", table.path)
    else:
        table.replace(build_df(), **lineage)


def build(spark: SparkSession, raw_path: str, folder: str, as_of: date) -> Warehouse:
    """Write the staged, fact and station tables to ``folder``, publish the views, and run the data tests.

    ``raw_path`` is a Parquet dataset with the raw feed schema, such as a ``FileLoader``'s raw table.
    Tables already built from the same raw files and reporting date are reused. A table left partially
    written by an interrupted build was never committed, so it is simply rewritten.
    """
    raw_df = spark.read.schema(RAW_TRIPS.schema).parquet(raw_path)
    staged, facts, stations = (
        table_factory(spark, folder) for table_factory in TABLES.values()
    )
    built_from = f"{_input_fingerprint(spark, raw_path)} as of {as_of}"
    _write_if_stale(
        staged,
        lambda: staged_trips(repartition_small_input(raw_df), as_of),
        built_from=built_from,
    )
    staged_df = staged.read()
    version = staged.version()
    run_concurrently(
        spark,
        lambda: _write_if_stale(
            facts, lambda: facts_by_month(staged_df, as_of), staged_version=version
        ),
        lambda: _write_if_stale(
            stations,
            lambda: build_station_dimension(staged_df, as_of),
            staged_version=version,
        ),
    )
    models = open_warehouse(spark, folder, as_of)
    return Warehouse(
        models, *run_tests(spark, models, folder, weights=TRIP_COUNT_EXPRS)
    )


def read_model(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the three tables. Raises ``FileNotFoundError`` unless all are committed and in sync."""
    tables = {
        model: table_factory(spark, folder) for model, table_factory in TABLES.items()
    }
    source_versions = {
        tables[model].note("staged_version") for model in ("facts", "stations")
    }
    if source_versions != {tables["staged"].version()}:
        raise FileNotFoundError(
            f"no finished warehouse in {folder}; build it, or resume its build"
        )
    return tables[name].read()


def open_warehouse(
    spark: SparkSession, folder: str, as_of: date
) -> dict[str, DataFrame]:
    """Publish the five views over a fully built warehouse in this session, and return all eight models.

    Nothing is built, tested or written. ``as_of`` only affects the views; the tables keep their stored values.
    """
    tables = {name: read_model(spark, folder, name) for name in TABLES}
    return tables | publish_views(tables["facts"], tables["stations"], as_of)
