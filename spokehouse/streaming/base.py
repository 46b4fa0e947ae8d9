"""Shared streaming logic: reading files from an inbox and writing each micro-batch idempotently."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spokehouse.sources.arrivals import (
    compute_high_water_marks,
    filter_unprocessed_rows,
)
from spokehouse.sources.feeds import TRIP_RECORDS
from spokehouse.sources.folders import HadoopFolder
from spokehouse.sources.tables import Table

MAX_FILES_PER_BATCH = 10_000


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether the batch is already committed to the table. Only the latest batch can be replayed."""
    last_batch_id = table.note("batch_id", -1)
    if last_batch_id > batch_id:
        raise RuntimeError(
            f"{table.path} is ahead of the stream, whose saved progress must be lost"
        )
    return last_batch_id == batch_id


def append_idempotent(table: Table, df: DataFrame, batch_id: int) -> None:
    if not is_batch_committed(table, batch_id):
        table.append(df, batch_id=batch_id)


def upsert_idempotent(
    table: Table,
    df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> set[str]:
    """Upsert ``df`` by applying ``merge_fn`` to the new and existing rows of the affected partitions.

    Return the names of those partitions, even if the batch was already committed.
    """
    affected_partitions = table.partitions_of(df)
    if not is_batch_committed(table, batch_id):
        if table.exists():
            df = df.unionByName(table.read(affected_partitions).select(*df.columns))
        table.replace_partitions(affected_partitions, merge_fn(df), batch_id=batch_id)
    return affected_partitions


class TripStream(ABC):
    """Base class for streams from an inbox of Parquet files. ``folder`` holds the tables and checkpoint."""

    feed = TRIP_RECORDS

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply stateless filters and projections to the input stream."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one prepared micro-batch to the tables. Must be idempotent, as batches can be replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored output of all batches processed so far."""

    def start(
        self,
        inbox: str,
        trigger_interval: str | None = None,
        max_files: int = MAX_FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        Without a ``trigger_interval``, the query processes all available files and then stops.
        """
        stream_df = (
            self.spark.readStream.schema(self.feed.schema)
            .options(maxFilesPerTrigger=max_files, recursiveFileLookup=True)
            # By default, Spark ignores files more than a week older than the newest file seen.
            .option("maxFileAge", "36500d")
            .parquet(inbox)
        )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(stream_df)
            .writeStream.foreachBatch(self.absorb)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def replay(self, df: DataFrame, delivery_key: Column) -> DataFrame:
        """Backfill from ``df`` by moving its rows into the inbox one ``delivery_key`` value at a time.

        The stream processes each delivery and then stops. A rerun first completes any interrupted
        backfill, then delivers only the rows loaded since.
        """
        folder = HadoopFolder(self.spark, self.folder)
        inbox = f"{self.folder}/inbox"
        previous_backfills = folder.names("pending")
        if previous_backfills:
            self._deliver_pending(folder)
            self.start(inbox).awaitTermination()
            delivered_df = self.spark.read.schema(self.feed.schema).parquet(
                inbox, recursiveFileLookup=True
            )
            df = filter_unprocessed_rows(df, compute_high_water_marks(delivered_df))
        if not previous_backfills or not df.isEmpty():
            with folder.publishing(
                f"pending/{len(previous_backfills):06d}"
            ) as staging_path:
                df.withColumn("delivery", delivery_key).write.parquet(
                    staging_path, partitionBy="delivery"
                )
                if not HadoopFolder(self.spark, staging_path).names(
                    ".", prefix="delivery="
                ):
                    # Write an empty delivery so that the tables are still created.
                    df.write.parquet(f"{staging_path}/delivery=0")
            self._deliver_pending(folder)
        return self.result()

    def _deliver_pending(self, folder: HadoopFolder) -> None:
        backfill_id = folder.names("pending")[-1]
        for name in folder.names(f"pending/{backfill_id}", prefix="delivery="):
            folder.move(f"pending/{backfill_id}/{name}", f"inbox/{backfill_id}/{name}")
            self.start(f"{self.folder}/inbox").awaitTermination()
