"""Exactly-once loading of new files and new raw rows.

Both loaders write a run's rows as one partition and then record the run in a ledger. If they are
interrupted in between, the run is missing from the ledger and the next attempt overwrites its partition.
"""

from collections.abc import Iterable
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from spokehouse.operators.csv_lines import parse_csv_lines
from spokehouse.operators.staging import staged_trips
from spokehouse.operators.tuning import run_concurrently, repartition_small_input
from spokehouse.sources.arrivals import (
    LOADED_FILE_KEYS,
    split_new_batches,
    compute_high_water_marks,
)
from spokehouse.sources.tables import Table
from spokehouse.sources.workspace import materialize

_LOADS_SCHEMA = """
    load_id STRING, run_number INT, raw_rows BIGINT, staged_rows BIGINT,
    first_starttime TIMESTAMP_NTZ, last_starttime TIMESTAMP_NTZ"""


def _runs_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, partition_by=["run_number"], rebalance=False)


def _write_run(
    table: Table, rows: DataFrame, run_number: int, last_finished: int
) -> None:
    """Write a run's rows, replacing the partitions of any runs that were never recorded in the ledger."""
    last_started = max(table.note("last_started", 0), run_number)
    unfinished_partitions = [
        f"run_number={number}" for number in range(last_finished + 1, last_started + 1)
    ]
    run_df = rows.withColumn("run_number", lit(run_number))
    table.replace_partitions(unfinished_partitions, run_df, last_started=run_number)


class FileLoader:
    """Loads CSV lines into the ``raw`` table and routes malformed lines to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._raw = _runs_table(spark, f"{folder}/raw_trips")
        self._quarantine = _runs_table(spark, f"{folder}/rejected_lines")
        self.ledger = Table(spark, f"{folder}/loaded_files")

    def raw(self, runs: Iterable[int] | None = None) -> DataFrame:
        """Read the raw rows of the given runs, or of all runs by default."""
        partitions = None if runs is None else set(map(self._raw.partition, runs))
        return self._raw.read(partitions).drop("run_number")

    def quarantine(self) -> DataFrame:
        return self._quarantine.read().drop("run_number")

    def load(self, lines_df: DataFrame, loaded_at: datetime | None = None) -> None:
        """Load the files in ``lines_df`` that are not yet in the ledger, tagging rows with ``loaded_at`` (UTC)."""
        last_finished = self.ledger.note("last_run", 0)
        if last_finished:
            lines_df = lines_df.join(
                self.ledger.read().select("filename"), "filename", "anti"
            )
            if lines_df.isEmpty():
                return
        run_number = last_finished + 1
        loaded_at = loaded_at or datetime.now(timezone.utc)
        audit_cols = (
            f"'load-{loaded_at:%Y%m%dT%H%M%S}-{run_number:06d}' AS load_id",
            f"TIMESTAMP_NTZ '{loaded_at:%Y-%m-%d %H:%M:%S.%f}' AS loaded_at",
        )
        lineage_cols = (
            "filename",
            "line_number AS file_row_number",
            "file_modified_time",
            *audit_cols,
        )
        parsed_df = materialize(
            parse_csv_lines(lines_df).withColumn(
                "line_text", expr("nvl2(problem, line_text, NULL)")
            )
        )
        valid_df = parsed_df.filter("problem IS NULL").selectExpr(
            "raw_data", *lineage_cols
        )
        rejected_df = parsed_df.filter("problem IS NOT NULL").selectExpr(
            "line_text", "problem", *lineage_cols
        )
        run_concurrently(
            self._spark,
            partial(_write_run, self._raw, valid_df, run_number, last_finished),
            partial(
                _write_run, self._quarantine, rejected_df, run_number, last_finished
            ),
        )
        counts_df = parsed_df.groupBy("filename").agg(
            expr("count_if(problem IS NULL) AS loaded_rows"),
            expr("count(problem) AS rejected_rows"),
        )
        # Left join so that files with no data lines are also recorded as loaded.
        files_df = (
            lines_df.select("filename")
            .distinct()
            .join(counts_df, "filename", "left")
            .fillna(0)
        )
        self.ledger.append(
            files_df.selectExpr("*", *audit_cols, f"{run_number} AS run_number"),
            last_run=run_number,
        )


class IncrementalStager:
    """Appends newly loaded raw rows to the ``staged`` table; ``ledger`` has one row per run, load and file."""

    def __init__(self, spark: SparkSession, folder: str):
        self.staged = _runs_table(spark, f"{folder}/staged")
        self.ledger = Table(spark, f"{folder}/staged_loads")

    def run(
        self, raw_df: DataFrame, as_of: date, delivery: Column | None = None
    ) -> None:
        """Stage the rows of ``raw_df`` that no earlier run has processed. Does nothing if there are none.

        Each ``delivery`` number is staged as a separate run, using that number as the run number if available.
        """
        batches = split_new_batches(
            raw_df, self.ledger, lit(1) if delivery is None else delivery
        )
        for delivery_number, batch_df in batches.items():
            last_finished = self.ledger.note("last_run", 0)
            run_number = max(delivery_number, last_finished + 1)
            _write_run(
                self.staged,
                staged_trips(repartition_small_input(batch_df), as_of),
                run_number,
                last_finished,
            )
            stats_df = (
                self.staged.read([self.staged.partition(run_number)])
                .groupBy(*LOADED_FILE_KEYS)
                .agg(
                    count("*").alias("staged_rows"),
                    F.min("starttime").alias("first_starttime"),
                    F.max("starttime").alias("last_starttime"),
                )
            )
            high_water_marks_df = compute_high_water_marks(
                batch_df, count("*").alias("raw_rows")
            )
            entries_df = high_water_marks_df.join(
                stats_df, LOADED_FILE_KEYS, "left"
            ).fillna(0, ["staged_rows"])
            self.ledger.append(
                entries_df.withColumn("run_number", lit(run_number)),
                last_run=run_number,
            )

    def loads(self) -> DataFrame:
        """Return the ledger aggregated by load and run."""
        if not self.ledger.exists():
            return self.ledger.spark.createDataFrame([], _LOADS_SCHEMA)
        return (
            self.ledger.read()
            .groupBy("load_id", "run_number")
            .agg(
                F.sum("raw_rows").alias("raw_rows"),
                F.sum("staged_rows").alias("staged_rows"),
                F.min("first_starttime").alias("first_starttime"),
                F.max("last_starttime").alias("last_starttime"),
            )
        )
