"""Ingestion jobs that load trip files, stage raw payloads, and build the warehouse."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnotnull, lit

from spokehouse.functions.clock import start_of_day
from spokehouse.operators.recovery import recover_trips
from spokehouse.operators.staging import staged_trips
from spokehouse.plans.common import (
    BATCH_CUTOFFS,
    REPORTING_DATE,
    assign_batch_number,
    resolve_output_dir,
    read_payloads,
    overwrite_and_read,
)
from spokehouse.session import clone_session
from spokehouse.sources import landing
from spokehouse.sources.feeds import RAW_TRIPS, ROW_KEYS, TRIP_FILE_LINES
from spokehouse.sources.workspace import materialize, generate_temp_path
from spokehouse.warehouse import build, ingestion
from spokehouse.warehouse.loading import FileLoader, IncrementalStager
from spokehouse.warehouse.models import staged_table

DEMOGRAPHIC_COLUMNS = ("birth_year", "gender", "gender_category", "age", "age_group")
# The SQL expression to group by when summarizing each view.
VIEW_LABEL_EXPRESSIONS = {
    "bikes": "current_status",
    "hourly": "coalesce(performance_tier, 'Unmatched')",
    "routes": "route_health_status",
    "durations": "time_recency",
    "users": "data_recency",
}


def load_trip_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load CSV files with varying schemas into the raw table and quarantine malformed lines.

    The feed's lines are first written to files in a landing directory. The result lists every data
    line as ``loaded``, with the keys and values of its stored payload, or as ``rejected``.
    """
    landing_dir = generate_temp_path(spark, "landing")
    landing.write_split_files(TRIP_FILE_LINES.read(spark, data_dir), landing_dir)
    loader = FileLoader(spark, resolve_output_dir(spark, output_dir))
    loader.load(landing.read_split_files(spark, landing_dir))

    payload_expr = "from_json(raw_data, 'MAP<STRING, STRING>')"
    loaded_df = loader.raw().selectExpr(
        "filename",
        "file_row_number",
        "'loaded' AS status",
        f"map_keys({payload_expr}) AS payload_keys",
        f"map_values({payload_expr}) AS payload_values",
    )
    rejected_df = loader.quarantine().selectExpr(
        "filename", "file_row_number", "'rejected' AS status"
    )
    return loaded_df.unionByName(rejected_df, allowMissingColumns=True)


def stage_trips(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Normalize raw payloads from every yearly schema into one typed trip table with quality tiers.

    Rider demographics are written to the table but excluded from the result.
    """
    table = staged_table(spark, resolve_output_dir(spark, output_dir))
    staged_df = overwrite_and_read(
        staged_trips(read_payloads(spark, data_dir), as_of), table
    )
    return staged_df.drop(*DEMOGRAPHIC_COLUMNS, "recovered_as")


def recover_misnamed_trips(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Recover trips dropped in staging due to misnamed files, append them to the table, and return them.

    The feed is staged first if ``output_dir`` has no staged table. The table's ``recovered_as`` column
    records the layout used to parse each recovered row. Previously recovered rows are not appended again.
    """
    table = staged_table(spark, resolve_output_dir(spark, output_dir))
    if not table.exists():
        table.replace(staged_trips(read_payloads(spark, data_dir), as_of))
    is_recovered = isnotnull("recovered_as")
    candidates_df = recover_trips(RAW_TRIPS.read(spark, data_dir), as_of)
    new_df = materialize(
        candidates_df.join(
            table.read().filter(is_recovered).select(*ROW_KEYS), list(ROW_KEYS), "anti"
        )
    )
    if not new_df.isEmpty():
        table.append(new_df.select(*candidates_df.columns))
    recovered_df = table.read().filter(is_recovered)
    return recovered_df.drop(*DEMOGRAPHIC_COLUMNS).withColumnRenamed(
        "recovered_as", "best_layout"
    )


def stage_rider_demographics(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return each staged rider's age, plus birth year and gender parsed or imputed by schema version."""
    return staged_trips(read_payloads(spark, data_dir), as_of).select(
        *ROW_KEYS, *DEMOGRAPHIC_COLUMNS
    )


def incremental_stage_loads(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    cutoffs: Sequence[date] = BATCH_CUTOFFS,
) -> DataFrame:
    """Stage the raw feed incrementally and return the load log.

    ``cutoffs`` splits the rows not yet staged in ``output_dir`` into batches.
    """
    stager = IncrementalStager(spark, resolve_output_dir(spark, output_dir))
    stager.run(RAW_TRIPS.read(spark, data_dir), as_of, assign_batch_number(cutoffs))
    return stager.loads()


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Build and test all tables and views from raw payloads, and report each model's size.

    Rerun with the same ``output_dir`` to resume an interrupted build.
    """
    return build.build(
        spark, RAW_TRIPS.path(data_dir), resolve_output_dir(spark, output_dir), as_of
    ).summary()


def open_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    reporting_dates: Sequence[date] = (REPORTING_DATE, date(2026, 7, 10)),
) -> DataFrame:
    """Reopen a warehouse in a new session and aggregate its five views by label for each reporting date.

    If ``warehouse_dir`` is omitted, a warehouse is first built from the raw feed. Otherwise no feed is read.
    """
    if not warehouse_dir:
        warehouse_dir = resolve_output_dir(spark, None)
        build.build(spark, RAW_TRIPS.path(data_dir), warehouse_dir, REPORTING_DATE)
    session, summary_dfs = clone_session(spark), []
    for reporting_date in reporting_dates:
        models = build.open_warehouse(session, warehouse_dir, reporting_date)
        summary_dfs += [
            models[name]
            .withColumns(
                {
                    "reporting_date": lit(reporting_date),
                    "model": lit(name),
                    "label": expr(label_expr),
                }
            )
            .groupBy("reporting_date", "model", "label")
            .agg(
                count("*").alias("row_count"),
                F.sum(build.TRIP_COUNT_EXPRS[name]).alias("trip_total"),
            )
            for name, label_expr in VIEW_LABEL_EXPRESSIONS.items()
        ]
    report_path = generate_temp_path(spark, "view-report")
    reduce(DataFrame.union, summary_dfs).write.parquet(report_path)
    return spark.read.parquet(report_path)


def ingest_files_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: date = REPORTING_DATE,
    second_run_from: date = BATCH_CUTOFFS[-1],
) -> DataFrame:
    """Ingest CSV files into the warehouse end to end and reconcile each file's line counts.

    The feed's files are written to a landing directory in two batches, split by modification time.
    Ingestion runs after each batch.
    """
    lines_df = TRIP_FILE_LINES.read(spark, data_dir)
    is_early = F.max("file_modified_time") < start_of_day(second_run_from)
    early_files_df = materialize(
        lines_df.groupBy("filename").agg(is_early.alias("is_early")).filter("is_early")
    )
    landing_dir = generate_temp_path(spark, "landing")
    warehouse_dir = resolve_output_dir(spark, output_dir)
    for batch_df in (
        lines_df.join(early_files_df, "filename", "semi"),
        lines_df.join(early_files_df, "filename", "anti"),
    ):
        landing.write_split_files(batch_df, landing_dir)
        ingestion.ingest(spark, landing_dir, warehouse_dir, as_of)
    return ingestion.build_file_reconciliation(spark, warehouse_dir)
