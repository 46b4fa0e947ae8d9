"""Exact BM25 retrieval across all shards of a corpus. Document indices are assigned in id order."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, flatten, sort_array
from pyspark.sql.types import ArrayType, LongType, StructType

from spokehouse.llm.arrays import (
    to_list_array,
    offsets_from_sizes,
    group_ids_from_offsets,
    concat_ranges,
    get_bytes_and_offsets,
)
from spokehouse.llm.bm25 import InvertedIndex, Postings
from spokehouse.llm.query_batch import QueryBatch
from spokehouse.llm.tasks import (
    map_batches,
    map_partitions,
    planning_once,
    release_finished_jobs,
    releasing_shuffles,
)
from spokehouse.operators.tuning import union_single_partitions, separate_union_tasks

_INDEX_SCHEMA = "doc_id BIGINT, bytes BIGINT, lead INT, terms BINARY, weights BINARY"
# Spark sorts an array much faster when its elements are non-nullable.
_RESULT_SCHEMA = (
    StructType()
    .add("query", "long")
    .add("keys", ArrayType(LongType(), containsNull=False))
)
# Prune used documents once the remaining ones account for at most this fraction of the searched bytes.
_PRUNING_FRACTION = 2 / 3
_DOCUMENTS_PER_BLOCK = 256
_QUERIES_PER_CHUNK = 64
# Keep task results small, because they are copied several times during collection.
_RESULTS_PER_TASK = 1 << 15
_SEARCHES_PER_CLEANUP = 4
_DOC_INDEX_BITS = 32
_MAX_DOC_INDEX = (1 << _DOC_INDEX_BITS) - 1


class Ranking(NamedTuple):
    """Documents sorted by descending score, with ties broken by ascending document index."""

    documents: np.ndarray
    scores: np.ndarray


class ShardedIndex:
    """A distributed index over Parquet rows of ``doc_id``, ``bytes``, ``lead``, ``terms`` and ``weights``.

    ``doc_ids`` lists all ids in ``index_df`` in ascending order, and ``sizes`` their sizes in bytes. Each task
    holds about ``shard_bytes`` of documents at a time. A document that is neither a seed nor unused in one
    search must not reappear in a later one: executors cache a shrinking set of rows until the index is closed.
    """

    def __init__(
        self,
        index_df: DataFrame,
        doc_ids: np.ndarray,
        sizes: np.ndarray,
        shard_bytes: int,
    ):
        self._context = index_df.sparkSession.sparkContext
        self._scan, self._stored = index_df, _read_balanced_partitions(
            index_df, self._context.defaultParallelism
        )
        self._searched = self._stored
        self._searched_bytes = sizes.sum()
        self._doc_ids, self._sizes = doc_ids, sizes
        self._shared_ids = self._context.broadcast(doc_ids)
        self._shard_bytes, self._searches = shard_bytes, 0

    def search(
        self, seeds: np.ndarray, unused_mask: np.ndarray, depth: int
    ) -> list[Ranking]:
        """Return the top ``depth`` documents for each seed, among those selected by ``unused_mask``."""
        self._narrow(seeds, unused_mask)
        seed_rows = self._rows(seeds, "lead", "terms").sort_by("lead")
        queries_bc = self._context.broadcast((seed_rows, unused_mask))
        seed_positions = seed_rows["place"].to_numpy()
        doc_ids_bc = self._shared_ids
        shard_bytes = self._shard_bytes

        def rank_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            query_rows, candidate_mask = queries_bc.value
            queries = QueryBatch(
                *_decode_numeric_arrays(query_rows["terms"], np.int32),
                query_rows["lead"].to_numpy(),
            )
            top_k = _TopK(queries.size, depth)
            for shard in _iter_shards(
                (
                    _filter_by_mask(batch, doc_ids_bc.value, candidate_mask)
                    for batch in batches
                ),
                shard_bytes,
            ):
                for block in _iter_blocks(shard):
                    documents = doc_ids_bc.value.searchsorted(
                        block["doc_id"].to_numpy()
                    )
                    top_k.offer(documents, queries.scores(*_decode_postings(block)))
            # Pre-sort the keys, because Spark merges sorted runs faster than it sorts from scratch.
            keys = np.sort(top_k.keys())[:, ::-1]
            negated_keys = to_list_array(
                -keys[keys >= 0], offsets_from_sizes((keys >= 0).sum(axis=1))
            )
            yield pa.record_batch(
                {"query": np.arange(queries.size), "keys": negated_keys}
            )

        spark, rankings = self._stored.sparkSession, {}
        with separate_union_tasks(spark), releasing_shuffles(spark), planning_once(
            spark
        ):
            partial_results_df = map_partitions(
                self._searched, rank_partition, _RESULT_SCHEMA
            )
            results = _merge_top_k(partial_results_df, len(seeds), int(depth)).toArrow()
        queries_bc.destroy()
        self._searches += 1
        if self._searches % _SEARCHES_PER_CLEANUP == 0:
            release_finished_jobs(spark)
        for query, negated_keys in zip(
            seed_positions[results["query"].to_numpy()], results["keys"]
        ):
            rankings[query] = _decode_ranking(-negated_keys.values.to_numpy())
        return [rankings[query] for query in range(len(seeds))]

    def gathered(self, documents: np.ndarray) -> "LocalIndex":
        """Collect a small set of ``documents``, given in ascending order, into an index on the driver."""
        return LocalIndex(
            documents, _build_index(self._rows(documents, "terms", "weights"))
        )

    def close(self) -> None:
        """Unpersist the rows cached on the executors."""
        if self._searched.is_cached:
            self._searched.unpersist()

    def _narrow(self, seeds: np.ndarray, unused_mask: np.ndarray) -> None:
        needed_mask = unused_mask.copy()
        needed_mask[seeds] = True
        needed_bytes = self._sizes[needed_mask].sum()
        if needed_bytes <= _PRUNING_FRACTION * self._searched_bytes:
            self.close()
            doc_ids_bc = self._shared_ids
            mask_bc = self._context.broadcast(needed_mask)
            pruned_df = map_batches(
                self._stored,
                lambda batch: _filter_by_mask(batch, doc_ids_bc.value, mask_bc.value),
                _INDEX_SCHEMA,
            )
            with separate_union_tasks(pruned_df.sparkSession):
                self._searched, self._searched_bytes = pruned_df.persist(), needed_bytes

    def _rows(self, documents: np.ndarray, *columns: str) -> pa.Table:
        ids = self._doc_ids[documents]
        # Avoid the uncached union: Spark retains finished jobs' plans and would repeat the ids in every branch.
        source_df = self._searched if self._searched.is_cached else self._scan
        matched_df = source_df.filter(f"doc_id IN ({', '.join(map(str, ids))})").select(
            "doc_id", *columns
        )
        with separate_union_tasks(matched_df.sparkSession):
            table = matched_df.toArrow()
        id_order = np.argsort(table["doc_id"].to_numpy())
        table = table.take(
            id_order[table["doc_id"].to_numpy().searchsorted(ids, sorter=id_order)]
        )
        return table.append_column("place", pa.array(np.arange(len(ids))))


class LocalIndex(NamedTuple):
    """An in-memory index searched without Spark. ``documents`` must include the seeds and all unused documents."""

    documents: np.ndarray
    inverted: InvertedIndex

    def search(
        self, seeds: np.ndarray, unused_mask: np.ndarray, depth: int
    ) -> list[Ranking]:
        candidate_mask = unused_mask[self.documents]
        scores_by_seed = (
            self.inverted.scores(seed)[candidate_mask]
            for seed in self.documents.searchsorted(seeds)
        )
        return [
            _decode_ranking(
                _top_k_keys(_keys(self.documents[candidate_mask], scores), depth)
            )
            for scores in scores_by_seed
        ]


class _TopK:
    """Tracks the top ``depth`` documents per query, skipping scores below each query's current cutoff."""

    def __init__(self, queries: int, depth: int):
        # Little spare capacity makes the cutoffs rise early, so fewer scores are encoded as keys.
        self._depth = depth
        self._most = depth + depth // 4
        self._keys = np.full((queries, self._most + _DOCUMENTS_PER_BLOCK), -1, np.int64)
        self._counts = np.zeros(queries, np.int64)
        self._floors = np.full(queries, -1.0)

    def offer(self, documents: np.ndarray, scores: np.ndarray) -> None:
        """Add a block of candidate ``documents``, with one row of ``scores`` per document."""
        num_queries = len(self._counts)
        flat_indices = np.flatnonzero(scores > self._floors)
        rows = flat_indices // num_queries
        query_ids = (flat_indices - rows * num_queries).astype(
            np.min_scalar_type(num_queries)
        )
        keys = _keys(documents.take(rows), scores.take(flat_indices))
        added_counts = np.bincount(query_ids, minlength=num_queries)
        free_slots = concat_ranges(
            np.arange(num_queries) * self._keys.shape[1] + self._counts, added_counts
        )
        self._keys.put(free_slots, keys.take(np.argsort(query_ids, kind="stable")))
        self._counts += added_counts
        full_queries = np.flatnonzero(self._counts > self._most)
        for start in range(0, len(full_queries), _QUERIES_PER_CHUNK):
            self._cut(full_queries[start : start + _QUERIES_PER_CHUNK])

    def keys(self) -> np.ndarray:
        """Return the top keys with one row per query, using -1 for empty slots."""
        return _top_k_keys(self._keys, self._depth)

    def _cut(self, query_ids: np.ndarray) -> None:
        top_keys = _top_k_keys(self._keys[query_ids], self._depth)
        self._keys[query_ids, : self._depth], self._keys[query_ids, self._depth :] = (
            top_keys,
            -1,
        )
        self._counts[query_ids] = self._depth
        # A score that rounds to the lowest retained score may still win the tie-break on document index.
        self._floors[query_ids] = np.nextafter(
            _scores(top_keys.min(axis=1)), np.float32(-1)
        )


def _read_balanced_partitions(index_df: DataFrame, num_partitions: int) -> DataFrame:
    """Read whole files into at most ``num_partitions`` partitions, balanced by bytes of text.

    Coalescing the input splits instead would leave some tasks with only file tails, which contain no rows.
    """
    file_name = col("_metadata.file_name")
    partition_files = [[] for _ in range(num_partitions)]
    partition_bytes = np.zeros(num_partitions, np.int64)
    for file, size in sorted(
        index_df.groupBy(file_name).sum("bytes").collect(), key=lambda row: -row[1]
    ):
        smallest_partition = partition_bytes.argmin()
        partition_files[smallest_partition].append(file)
        partition_bytes[smallest_partition] += size
    partition_dfs = [
        index_df.filter(file_name.isin(files)) for files in partition_files if files
    ] or [index_df]
    return union_single_partitions(
        [
            df.select("doc_id", "bytes", "lead", "terms", "weights")
            for df in partition_dfs
        ]
    )


def _merge_top_k(partial_results_df: DataFrame, queries: int, depth: int) -> DataFrame:
    """Merge per-task results into the top ``depth`` per query. Keys are negated, so the best sort first."""
    top_keys = F.slice(sort_array(flatten(collect_list("keys"))), 1, depth)
    num_partitions = max(
        partial_results_df.sparkSession.sparkContext.defaultParallelism,
        queries * depth // _RESULTS_PER_TASK,
    )
    return (
        partial_results_df.repartition(num_partitions, "query")
        .groupBy("query")
        .agg(top_keys.alias("keys"))
    )


def _filter_by_mask(
    batch: pa.RecordBatch, doc_ids: np.ndarray, mask: np.ndarray
) -> pa.RecordBatch:
    return batch.filter(mask[doc_ids.searchsorted(batch["doc_id"])])


def _iter_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        while len(batch):
            cumulative_bytes = buffered_bytes + batch["bytes"].to_numpy().cumsum()
            num_rows = min(
                int(cumulative_bytes.searchsorted(shard_bytes)) + 1, len(batch)
            )
            buffer.append(batch[:num_rows])
            batch = batch[num_rows:]
            buffered_bytes = cumulative_bytes[num_rows - 1]
            if buffered_bytes >= shard_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _iter_blocks(shard: pa.Table) -> Iterator[pa.Table]:
    """Split a shard into blocks by ``lead`` and size. Similar documents share terms and score faster together."""
    sorted_shard = shard.sort_by([("lead", "ascending"), ("bytes", "descending")])
    return (
        sorted_shard.slice(start, _DOCUMENTS_PER_BLOCK)
        for start in range(0, len(sorted_shard), _DOCUMENTS_PER_BLOCK)
    )


def _build_index(rows: pa.Table) -> InvertedIndex:
    terms, weights, offsets = _decode_postings(rows)
    return InvertedIndex(
        Postings(group_ids_from_offsets(offsets).astype(np.int32), terms, weights),
        len(rows),
    )


def _decode_postings(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    (terms, offsets), (weights, _) = _decode_numeric_arrays(
        rows["terms"], np.int32
    ), _decode_numeric_arrays(rows["weights"], np.float32)
    return terms, weights, offsets


def _decode_numeric_arrays(
    binary_column: pa.ChunkedArray, kind: type
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_bytes_and_offsets(binary_column.combine_chunks())
    return data.view(kind), offsets // np.dtype(kind).itemsize


def _keys(documents: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Encode scores and document indices as integer sort keys, where larger keys rank higher.

    This relies on a score's bit pattern sorting in the same order as its value.
    """
    keys = scores.astype(np.float32).view(np.int32).astype(np.int64)
    keys <<= _DOC_INDEX_BITS
    keys |= _MAX_DOC_INDEX - documents
    return keys


def _scores(keys: np.ndarray) -> np.ndarray:
    return (keys >> _DOC_INDEX_BITS).astype(np.int32).view(np.float32)


def _top_k_keys(keys: np.ndarray, count: int) -> np.ndarray:
    return np.partition(keys, -count)[..., -count:] if keys.shape[-1] > count else keys


def _decode_ranking(keys: np.ndarray) -> Ranking:
    keys = np.sort(keys)[::-1]
    return Ranking(_MAX_DOC_INDEX - (keys & _MAX_DOC_INDEX), _scores(keys))
