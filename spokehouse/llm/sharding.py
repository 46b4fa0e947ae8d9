"""Write documents to shards and reshard them with minimal data movement.

A layout is a folder whose manifest lists each shard's Parquet files in order. Resharding solves a
minimum-cost flow from the old shard sizes to the new capacities, takes each transfer as a block from
the end of its source shard, and rewrites only the files that overlap those blocks. The new manifest
references all other files in place, and the old layout is left unchanged.

Planning (:mod:`~spokehouse.llm.transfers`) needs only a few numbers per shard, and each shard can have
any number of files.
"""

import heapq
import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    concat,
    count,
    expr,
    greatest,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.types import StructType

from spokehouse.llm.corpus import null_to_empty
from spokehouse.llm.tasks import prepare_workers, releasing_shuffles, store
from spokehouse.llm.transfers import plan_transfers
from spokehouse.sources.folders import HadoopFolder

# Bytes added to each document's text size to account for its id.
ROW_OVERHEAD_BYTES = 8
MAX_ROWS_PER_FILE = 1_000_000

_FILE_NAME_EXPR = (
    "regexp_extract(_metadata.file_path, 'shard=[0-9]+/[^/]+$', 0) AS file"
)


@dataclass(frozen=True)
class ShardLayout:
    """Sharded documents written to ``folder`` by :func:`write_shards` or :func:`reshard`."""

    spark: SparkSession
    folder: str

    def manifest(self) -> DataFrame:
        """Return each file's ``shard``, ``path``, ``rows``, ``bytes``, and row and byte offsets in its shard."""
        return self.spark.read.parquet(f"{self.folder}/manifest")

    def sizes(self) -> np.ndarray:
        """Return the size in bytes of each shard, from shard 0 to the last non-empty one."""
        bytes_by_shard = dict(self.manifest().groupBy("shard").sum("bytes").collect())
        return np.array(
            [
                bytes_by_shard.get(shard, 0)
                for shard in range(max(bytes_by_shard, default=-1) + 1)
            ],
            np.int64,
        )

    def read(self, *columns: Column | str) -> DataFrame:
        """Return each document's ``shard``, ``slot`` (consecutive from 0), ``size`` and ``document`` struct.

        Pass expressions on that struct as ``columns`` to select them instead of the whole struct.
        """
        manifest_df = self.manifest()
        rows_df = self.rows_of(manifest_df).select(
            "file", "row_index", "size", *(columns or ["document"])
        )
        return rows_df.join(
            manifest_df.select("file", "shard", "rows_before"), "file"
        ).select(
            "shard",
            (col("rows_before") + col("row_index")).alias("slot"),
            *rows_df.columns[2:],
        )

    def rows_of(self, files_df: DataFrame) -> DataFrame:
        """Read the given files from the manifest, adding each row's ``file`` and ``row_index`` in that file."""
        schema = StructType.fromJson(
            json.loads(HadoopFolder(self.spark, self.folder).read_text("schema.json"))
        )
        paths = [file.path for file in files_df.select("path").collect()]
        rows_df = self.spark.read.schema(schema).parquet(*paths)
        return rows_df.selectExpr(
            _FILE_NAME_EXPR, "_metadata.row_index", "size", "document"
        )


def write_shards(
    docs: DataFrame,
    shard: Column,
    folder: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ShardLayout:
    """Write each row, with all its columns, to the given shard of a layout in a new ``folder``.

    A row's size is the UTF-8 byte length of its text (0 if null) plus 8. Duplicate rows and rows with
    a null id are included. A null or negative shard maps to shard 0. Empty input produces an empty
    layout.
    """
    rows_df = docs.select(
        greatest(shard.cast("int"), lit(0)).alias("shard"),
        (
            octet_length(null_to_empty(text_col)).cast("bigint") + ROW_OVERHEAD_BYTES
        ).alias("size"),
        struct("*").alias("document"),
    )
    partitioned_df = rows_df.hint("rebalance", "shard").sortWithinPartitions(
        "shard", col("document")[id_col]
    )
    return _commit_layout(partitioned_df, None, folder)


def compute_even_capacities(layout: ShardLayout, num_shards: int) -> list[int]:
    """Return capacities that divide a layout's bytes evenly across ``num_shards`` shards."""
    base_capacity, remainder = divmod(int(layout.sizes().sum()), num_shards)
    return [base_capacity + (shard < remainder) for shard in range(num_shards)]


def reshard(
    layout: ShardLayout,
    capacities: Sequence[int],
    folder: str,
    costs: np.ndarray | None = None,
    zones: Sequence[int] | None = None,
) -> ShardLayout:
    """Write a layout to a new ``folder`` in which shard ``i`` holds up to ``capacities[i]`` bytes.

    Minimizes the bytes moved or, given ``costs`` between ``zones``, the total cost (see :func:`plan_transfers`).
    Raises ``ValueError`` if capacity is insufficient. Documents are never split, so a shard can deviate from
    its planned size by less than one document per file it shares with other shards. The deviation is usually
    much smaller, because a file's smallest documents are assigned last. Ties in size are broken by row order.
    """
    manifest_df = layout.manifest()
    quotas_df = store(
        _compute_file_quotas(
            manifest_df, plan_transfers(layout.sizes(), capacities, costs, zones)
        )
    )
    single_target_df = quotas_df.filter("size(quotas) = 1").select(
        "file", col("quotas.target").alias("targets")
    )
    targets_df = store(
        single_target_df.union(
            _assign_split_file_rows(layout, quotas_df.filter("size(quotas) > 1"))
        )
    )
    reassigned_df = (
        layout.rows_of(quotas_df)
        .join(targets_df, "file")
        .withColumn("shard", expr("targets[INT(row_index % size(targets))]"))
        .sortWithinPartitions("shard", "file", "row_index")
        .select("shard", "size", "document")
    )
    return _commit_layout(
        reassigned_df, manifest_df.join(quotas_df, "file", "left_anti"), folder
    )


def _compute_file_quotas(manifest_df: DataFrame, blocks: pa.Table) -> DataFrame:
    """For each file with outgoing data, compute the bytes assigned to each target shard, including its own.

    The range join between files and blocks is binned by the mean block length, so a huge shard does not
    cross join all its files with all its blocks. Each overlap is counted only in the bin where it starts.
    """
    block_lengths = blocks["end"].to_numpy() - blocks["start"].to_numpy()
    bin_size = int(block_lengths.sum()) // max(len(blocks), 1) + 1

    def explode_into_bins(df: DataFrame, start: str, end: str) -> DataFrame:
        return df.selectExpr(
            "*",
            f"explode(sequence({start} DIV {bin_size}, ({end}) DIV {bin_size})) AS stretch",
        )

    binned_blocks_df = explode_into_bins(
        manifest_df.sparkSession.createDataFrame(blocks), "start", "end"
    )
    return (
        explode_into_bins(manifest_df, "bytes_before", "bytes_before + bytes")
        .join(binned_blocks_df, ["shard", "stretch"])
        .withColumn(
            "quota",
            expr("least(end, bytes_before + bytes) - greatest(start, bytes_before)"),
        )
        .filter(f"quota > 0 AND stretch = greatest(start, bytes_before) DIV {bin_size}")
        .groupBy("file", "path", "shard")
        .agg(collect_list(struct("target", "quota")).alias("quotas"))
        .filter("quotas.target <> array(shard)")
    )


def _assign_split_file_rows(layout: ShardLayout, files_df: DataFrame) -> DataFrame:
    """Assign a target shard to each row of the files that span a block boundary. Reads only the row sizes."""

    def assign_targets(rows: pa.Table, file_quotas: pa.Table) -> pa.Table:
        sizes = rows.sort_by("row_index")["size"].to_numpy()
        excess_heap = sorted(
            (-entry["quota"], entry["target"])
            for entry in file_quotas["quotas"][0].as_py()
        )
        targets = np.empty(len(sizes), np.int32)
        # Greedily assign rows, largest first, to the target with the most remaining quota.
        for row in np.argsort(-sizes, kind="stable"):
            excess, targets[row] = excess_heap[0]
            heapq.heapreplace(excess_heap, (excess + sizes[row], targets[row]))
        return pa.table({"file": file_quotas["file"], "targets": [targets]})

    prepare_workers(layout.spark)
    sizes_by_file = layout.rows_of(files_df).drop("document").groupBy("file")
    return sizes_by_file.cogroup(files_df.groupBy("file")).applyInArrow(
        assign_targets, "file STRING, targets ARRAY<INT>"
    )


def _commit_layout(
    rows_df: DataFrame, retained_files_df: DataFrame | None, folder: str
) -> ShardLayout:
    """Write ``rows_df`` as new files, then commit a manifest that lists them after ``retained_files_df``."""
    spark = rows_df.sparkSession
    data_path = f"{folder}/data"
    with releasing_shuffles(spark):
        rows_df.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).partitionBy(
            "shard"
        ).parquet(data_path)
    HadoopFolder(spark, folder).publish_text(
        "schema.json", rows_df.drop("shard").schema.json()
    )
    files_df = (
        spark.read.schema("size BIGINT, shard INT")
        .parquet(data_path)
        .groupBy("shard", expr(_FILE_NAME_EXPR))
        .agg(count("*").alias("rows"), F.sum("size").alias("bytes"))
        .withColumns(
            {
                "path": concat(lit(f"{data_path}/"), "file"),
                "rows_before": lit(None).cast("bigint"),
            }
        )
    )
    if retained_files_df is not None:
        files_df = files_df.union(retained_files_df.select(*files_df.columns))
    window = Window.partitionBy("shard").orderBy(asc_nulls_last("rows_before"), "file")
    offset_columns = {
        f"{name}_before": F.sum(name).over(window) - col(name)
        for name in ("rows", "bytes")
    }
    files_df.withColumns(offset_columns).write.parquet(f"{folder}/manifest")
    return ShardLayout(spark, folder)
