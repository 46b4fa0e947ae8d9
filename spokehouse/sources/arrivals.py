"""Incremental reads that select the unprocessed rows of an append-only feed.

Progress is tracked per load and file as a high-water mark on the load time. This allows a load to
arrive late, span several files, or keep appending rows for a file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spokehouse.sources.folders import HadoopFolder
from spokehouse.sources.tables import Table
from spokehouse.sources.workspace import materialize, generate_temp_path

LOADED_FILE_KEYS = ["load_id", "filename"]


def compute_high_water_marks(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest ``loaded_at`` per load and file as ``taken_until``, plus any ``extra_aggs``."""
    return df.groupBy(*LOADED_FILE_KEYS).agg(
        F.max("loaded_at").alias("taken_until"), *extra_aggs
    )


def filter_unprocessed_rows(feed_df: DataFrame, progress_df: DataFrame) -> DataFrame:
    """Return the rows of ``feed_df`` not covered by a high-water mark in ``progress_df``.

    Files with new rows are identified from the load metadata columns alone. Their load id range is
    then pushed down so the scan can skip the remaining columns of older loads.
    """
    high_water_marks_df = progress_df.groupBy(*LOADED_FILE_KEYS).agg(
        F.max("taken_until").alias("mark")
    )
    pending_files_df = materialize(
        compute_high_water_marks(feed_df)
        .join(high_water_marks_df, LOADED_FILE_KEYS, "left")
        .filter("mark IS NULL OR taken_until > mark")
        .drop("taken_until")
    )
    min_load_id, max_load_id = pending_files_df.agg(
        F.min("load_id"), F.max("load_id")
    ).first()
    return (
        feed_df.filter(col("load_id").between(min_load_id, max_load_id))
        .join(pending_files_df, LOADED_FILE_KEYS)
        .filter("mark IS NULL OR loaded_at > mark")
        .select(*feed_df.columns)
    )


def split_new_batches(
    feed_df: DataFrame, progress_table: Table, batch_number: Column
) -> dict[int, DataFrame]:
    """Split rows not yet covered by ``progress_table`` into batches, keyed by ascending ``batch_number``.

    New rows are selected once and written to the shared temp directory, partitioned by batch. No batch
    is empty. Within a file, later rows must not have a lower batch number.
    """
    spark = feed_df.sparkSession
    new_df = (
        filter_unprocessed_rows(feed_df, progress_table.read())
        if progress_table.exists()
        else feed_df
    )
    path = generate_temp_path(spark, "deliveries")
    new_df.withColumn("delivery", batch_number).write.parquet(
        path, partitionBy="delivery"
    )
    batch_numbers = sorted(
        int(name.partition("=")[2])
        for name in HadoopFolder(spark, path).names(".", "delivery=")
    )
    return {
        number: spark.read.schema(feed_df.schema).parquet(f"{path}/delivery={number}")
        for number in batch_numbers
    }
