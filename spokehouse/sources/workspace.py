"""Working space in the folder that the cluster shares, named by ``spark.checkpoint.dir``.

Intermediate results live there rather than on executors, so losing an executor loses nothing.
"""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from spokehouse.sources.folders import HadoopFolder

SHARED_FOLDER_CONF = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured shared folder. Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    configured_folder = (
        spark.conf.get(SHARED_FOLDER_CONF, None) or sc.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONF} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spokehouse-"))
    return sc.getCheckpointDir()


def generate_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate their lineage."""
    spark = rows.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return rows.checkpoint()


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet, which also gives Spark accurate size statistics.

    The result is broadcast in a join only if its size is under the broadcast threshold. Otherwise
    both sides are shuffled, and adaptive query execution can split skewed partitions.
    """
    return _stored(
        rows, generate_temp_path(rows.sparkSession, "intermediate"), partition_by
    )


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files on exit so long-running jobs do not accumulate them."""
    shared_folder = HadoopFolder(
        rows.sparkSession, get_shared_folder(rows.sparkSession)
    )
    name = f"passing-{uuid4().hex}"
    try:
        yield _stored(rows, f"{shared_folder.path}/{name}")
    finally:
        shared_folder.remove(name)


def _stored(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.parquet(folder, partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors and unpersist on exit. Preserves lineage and leaves no files."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
