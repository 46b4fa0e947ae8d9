"""Readers and writers for landing folders, which hold raw trip files before they are loaded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, zeroifnull

from spokehouse.sources.feeds import RAW_TRIPS
from spokehouse.sources.folders import HadoopFolder
from spokehouse.sources.workspace import materialize

LINES_PER_CHUNK = 100_000

_GLOB_ESCAPES = str.maketrans({char: f"\\{char}" for char in "\\*?[]{}"})
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_CHUNK_INDEX_SCHEMA = (
    "piece STRING, filename STRING, first_line BIGINT, file_modified_time TIMESTAMP_NTZ"
)


def write_raw_json(raw_df: DataFrame, folder: str) -> None:
    """Write raw rows to a new folder as JSON Lines."""
    raw_df.write.options(**_JSON_OPTIONS).json(folder)


def read_raw_json(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw rows from JSON Lines files."""
    return spark.read.schema(RAW_TRIPS.schema).options(**_JSON_OPTIONS).json(folder)


def _get_relative_path(spark: SparkSession, folder: str, uri_col: str) -> Column:
    """Convert the file URI in ``uri_col`` to a decoded path relative to ``folder``."""
    folder_prefix = (
        rf"\A[^/]*(?://[^/]*)?(?:/[^/]+){{{HadoopFolder(spark, folder).depth()}}}/"
    )
    return expr(
        f"url_decode(replace(regexp_replace({uri_col}, r'{folder_prefix}', ''), '+', '%2B'))"
    )


def read_lines(
    spark: SparkSession, folder: str, paths: Sequence[str] | None = None
) -> DataFrame:
    """Read the text files under ``folder`` with line numbers, optionally limited to relative ``paths``.

    ``filename`` is the path relative to the folder. Large files are read in parallel blocks. Each task
    numbers its own lines, which are then offset by the line counts of the preceding blocks.
    """
    input_paths = (
        [folder]
        if paths is None
        else [f"{folder}/{path.translate(_GLOB_ESCAPES)}" for path in paths]
    )
    text_df = materialize(
        spark.read.text(input_paths, lineSep="\n", recursiveFileLookup=True).selectExpr(
            "_metadata.file_path",
            "_metadata.file_block_start",
            "_metadata.file_modification_time",
            "monotonically_increasing_id() AS serial",
            "value AS line_text",
        )
    )
    block_keys = ["file_path", "file_block_start"]
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    block_offsets_df = materialize(
        text_df.groupBy(*block_keys)
        .agg(count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .withColumn("shift", cumulative_lines - col("last_serial"))
        .withColumn("filename", _get_relative_path(spark, folder, "file_path"))
    )
    return text_df.join(block_offsets_df, block_keys).selectExpr(
        "filename",
        "serial + shift AS line_number",
        "line_text",
        "CAST(file_modification_time AS TIMESTAMP_NTZ) AS file_modified_time",
    )


def read_new_files(
    spark: SparkSession, folder: str, known_files_df: DataFrame | None = None
) -> DataFrame:
    """Read numbered lines from a landing folder that holds either whole or chunked files.

    Files whose ``filename`` is in ``known_files_df`` are skipped without being opened.
    """
    is_split = HadoopFolder(spark, folder).has("index/_SUCCESS")
    read_fn = read_split_files if is_split else read_lines
    if known_files_df is None:
        return read_fn(spark, folder)
    if is_split:
        listing_df = _read_chunk_index(spark, folder).selectExpr(
            "filename", "concat('piece=', piece) AS path"
        )
    else:
        files_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
        relative_path = _get_relative_path(spark, folder, "_metadata.file_path")
        listing_df = files_df.select(
            relative_path.alias("filename"), relative_path.alias("path")
        )
    new_files_df = listing_df.join(
        known_files_df.select("filename"), "filename", "anti"
    )
    return read_fn(spark, folder, [row.path for row in new_files_df.collect()])


def write_split_files(
    lines_df: DataFrame, folder: str, lines_per_piece: int = LINES_PER_CHUNK
) -> None:
    """Append numbered lines to a landing folder as text files. Their filenames must be new to the folder.

    Large files are split into chunks so that no single task writes a whole file. ``index`` maps each
    chunk to its source file and first line. Missing lines are written as blanks to preserve numbering.
    """
    chunk_id = expr(f"concat(md5(filename), '-', line_number DIV {lines_per_piece})")
    chunked_df = lines_df.withColumn("piece", chunk_id)
    prev_line_number = lag("line_number").over(
        Window.partitionBy("piece").orderBy("line_number")
    )
    (
        chunked_df.withColumn(
            "missing", zeroifnull(col("line_number") - prev_line_number - 1)
        )
        .sortWithinPartitions("piece", "line_number")
        .selectExpr("piece", "concat(repeat(chr(10), INT(missing)), line_text)")
        .write.mode("append")
        .partitionBy("piece")
        .option("maxRecordsPerFile", 0)
        .text(f"{folder}/files", lineSep="\n")
    )
    chunked_df.groupBy("piece", "filename").agg(
        F.min("line_number").alias("first_line"),
        F.max("file_modified_time").alias("file_modified_time"),
    ).write.parquet(f"{folder}/index", mode="append")


def _read_chunk_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_CHUNK_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_split_files(
    spark: SparkSession, folder: str, pieces: Sequence[str] | None = None
) -> DataFrame:
    """Read numbered lines from the chunked files written by :func:`write_split_files`."""
    index_df = _read_chunk_index(spark, folder)
    return (
        read_lines(spark, f"{folder}/files", pieces)
        .selectExpr(
            "regexp_extract(filename, 'piece=([^/]+)') AS piece",
            "line_number",
            "line_text",
        )
        .join(index_df, "piece")
        .selectExpr(
            "filename",
            "first_line + line_number - 1 AS line_number",
            "line_text",
            "file_modified_time",
        )
    )
