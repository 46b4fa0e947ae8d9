"""Shuffle large numbers of tiny records, such as one per word of a corpus.

Storing each record as a Spark row would take several times the disk and CPU. Instead, each batch packs
its records into one row per destination shard, and each shard is then processed as NumPy columns.
The shard count scales to keep shards small, independently of the number of shuffle partitions.

Terabytes of text need more shards than a batch has records, which would leave one record per packed
row. In that case the shuffle runs in two stages: rows first go to intermediate buckets, each of which
covers a range of shards and repacks records from many batches. Shard contents are the same either way.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spokehouse.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    find_run_offsets,
)
from spokehouse.llm.tasks import map_partitions
from spokehouse.operators.tuning import task_count

RECORDS_PER_SHARD = 750_000
# Above this shard count, packed rows hold so few records that a two-stage shuffle is cheaper.
MOST_DIRECT_SHARDS = 1 << 16
DEPOTS = 1 << 13
# Number of bytes to buffer before repacking in the intermediate stage.
BUFFER_BYTES = 16 << 20

_FINAL_SHARD_FIELD = {"final_shard": np.int32}


def shard_count(spark: SparkSession, records: int) -> int:
    return max(task_count(spark), records // RECORDS_PER_SHARD + 1)


@dataclass
class PackedShuffle:
    """A shuffle of packed records, defined by the NumPy dtype of each field and the number of shards."""

    fields: Mapping[str, type]
    shards: int

    def __post_init__(self) -> None:
        is_direct = self.shards <= MOST_DIRECT_SHARDS
        self._shards_per_stop = 1 if is_direct else self.shards // DEPOTS + 1
        self._posted_fields = (
            self.fields if is_direct else {**self.fields, **_FINAL_SHARD_FIELD}
        )

    @property
    def schema(self) -> str:
        return _build_packed_schema(self._posted_fields)

    def pack(self, route: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
        """Pack records into rows for shuffling. Records with the same ``route`` hash go to the same shard."""
        shard_ids = (route % np.uint64(self.shards)).astype(
            np.min_scalar_type(self.shards)
        )
        return _pack_records(
            shard_ids // self._shards_per_stop,
            {**columns, "final_shard": shard_ids},
            self._posted_fields,
        )

    def deliver(
        self, packed_df: DataFrame, func: Callable[..., pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Shuffle the packed rows and call ``func`` once per shard, passing each field as a keyword argument."""

        def process_shard(shard: pa.Table) -> pa.Table:
            return pa.table(func(**_unpack_records(shard, self.fields)))

        if self._shards_per_stop > 1:
            bucketed_df = packed_df.repartition("stop").sortWithinPartitions("stop")
            packed_df = map_partitions(
                bucketed_df, self._forward, _build_packed_schema(self.fields)
            )
        return packed_df.groupBy("stop").applyInArrow(process_shard, schema)

    def _forward(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _buffer_batches(batches):
            columns = _unpack_records(table, self._posted_fields)
            yield _pack_records(columns["final_shard"], columns, self.fields)


def _build_packed_schema(fields: Mapping[str, type]) -> str:
    return ", ".join(["stop INT", *(f"{name} BINARY" for name in fields)])


def _pack_records(
    stop: np.ndarray, columns: dict[str, np.ndarray], fields: Mapping[str, type]
) -> pa.RecordBatch:
    """Pack records into one row per ``stop``, the shuffle key identifying a shard or an intermediate bucket."""
    order = np.argsort(stop, kind="stable")
    stop = stop[order]
    offsets = find_run_offsets(stop)
    packed_columns = {
        name: to_binary_array(columns[name].astype(dtype, copy=False)[order], offsets)
        for name, dtype in fields.items()
    }
    return pa.record_batch(
        {"stop": stop[offsets[:-1]].astype(np.int32), **packed_columns}
    )


def _unpack_records(
    packed_table: pa.Table, fields: Mapping[str, type]
) -> dict[str, np.ndarray]:
    return {
        name: np.concatenate(
            [get_bytes_and_offsets(chunk)[0] for chunk in packed_table[name].chunks]
        ).view(dtype)
        for name, dtype in fields.items()
    }


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine batches into tables of about ``BUFFER_BYTES`` each."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= BUFFER_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
