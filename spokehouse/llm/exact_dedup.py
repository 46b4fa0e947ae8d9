"""Exact deduplication using a tree merge of sorted digest runs.

Each partition sorts its digests into runs. The low bits of a digest determine the node that owns it,
and at each level a node exchanges runs only with the few peers whose id differs in that level's
bits. Each owner's entries therefore move up a binomial tree, and because every node is the root of
one such tree, the load stays balanced. Each level merges the incoming runs and keeps one entry per
text, so a large duplicate group is partially aggregated at every level instead of skewing one task.

The merge runs in two passes. The first uses only digests to find candidate duplicates. The second
includes the candidates' texts, which every level compares before merging entries, to rule out collisions.
"""

import heapq
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import Literal

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import inline, lit, sha2, xxhash64

from spokehouse.llm.corpus import to_documents, join_by_id, exclude_documents
from spokehouse.llm.tasks import iter_rows, map_partitions, salted_join, store
from spokehouse.operators.tuning import task_count

# Bits of the owner's node id resolved per level. Three bits give a merge fan-in of eight.
BITS_PER_LEVEL = 3
# Approximate size of the pages that runs are shuffled in. A merge holds one page per run in memory.
PAGE_BYTES = 1 << 16

KeepPolicy = Literal["smallest", "largest"]
# (digest, text, id to keep, running group size)
Entry = tuple[int, str, int, int]

_ARROW_ENTRY_TYPE = pa.struct(
    {
        "digest": pa.int64(),
        "text": pa.string(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
    }
)
_ENTRY_BYTES = 32
_PAGE_SCHEMA = """
    node BIGINT, first_digest BIGINT,
    entries ARRAY<STRUCT<digest: BIGINT, text: STRING, keep_id: BIGINT, group_size: BIGINT>>"""


def find_exact_duplicates(
    docs: DataFrame,
    *,
    keep: KeepPolicy = "smallest",
    digest: Callable[[str], Column] = xxhash64,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, a ``kept`` flag and ``text_sha256`` for each document.

    Documents with identical text, of any length, form a group that keeps its smallest or largest id.
    ``digest`` can be any integer hash function: collisions affect performance but not correctness.
    Null and empty texts form one group. Rows with a null id are dropped, rows with the same id count
    as one document, other columns are ignored, and empty input produces empty output.
    """
    documents = to_documents(docs, id_col, text_col)
    return (
        documents.select("doc_id", sha2("text", 256).alias("text_sha256"))
        .join(_verify_duplicates(documents, keep, digest), "doc_id", "left")
        .selectExpr(
            "doc_id",
            "coalesce(keep_id, doc_id) AS keep_id",
            "coalesce(group_size, 1) AS group_size",
            "coalesce(keep_id = doc_id, true) AS kept",
            "text_sha256",
        )
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    keep: KeepPolicy = "smallest",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row per group found by :func:`find_exact_duplicates`, preserving all columns."""
    documents = to_documents(docs, id_col, text_col)
    duplicates = _verify_duplicates(documents, keep, xxhash64)
    return exclude_documents(
        documents, store(duplicates.filter("doc_id <> keep_id").select("doc_id"))
    )


def _verify_duplicates(
    documents: DataFrame, keep: KeepPolicy, digest: Callable[[str], Column]
) -> DataFrame:
    """Return ``keep_id`` and ``group_size`` for each document whose digest is not unique."""
    select_id = {"smallest": min, "largest": max}[keep]
    digests = store(
        documents.select("doc_id", digest("text").cast("bigint").alias("digest"))
    )
    duplicate_digests = _tree_merge(
        digests.withColumn("text", lit("")), select_id
    ).filter("group_size > 1")
    candidates = salted_join(
        digests, duplicate_digests.select("digest"), ["digest"], "doc_id"
    )
    candidates = store(join_by_id(documents.select("doc_id", "text"), candidates))
    verified = salted_join(
        candidates, _tree_merge(candidates, select_id), ["digest", "text"], "doc_id"
    )
    return verified.select("doc_id", "keep_id", "group_size")


def _tree_merge(df: DataFrame, select_id: Callable[[int, int], int]) -> DataFrame:
    """Aggregate to one row per ``digest`` and ``text``, with its ``keep_id`` and ``group_size``."""
    node_bits = (task_count(df.sparkSession) - 1).bit_length()
    num_nodes = 1 << node_bits
    # The last level has no bits left to route on, so it only merges.
    first_level, *remaining_levels = (
        _MergeLevel(select_id, ((2**BITS_PER_LEVEL - 1) << shift) % num_nodes)
        for shift in range(0, node_bits + BITS_PER_LEVEL, BITS_PER_LEVEL)
    )

    def build_initial_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return first_level.send(
            TaskContext.get().partitionId() % num_nodes, iter_rows(batches)
        )

    entries = df.selectExpr("digest", "text", "doc_id", "1L").sortWithinPartitions(
        "digest"
    )
    pages = map_partitions(entries, build_initial_runs, _PAGE_SCHEMA)
    for level in remaining_levels:
        shuffled_pages = pages.repartition("node").sortWithinPartitions(
            "node", "first_digest"
        )
        pages = map_partitions(shuffled_pages, level.merge_and_send, _PAGE_SCHEMA)
    return pages.select(inline("entries"))


@dataclass(frozen=True)
class _MergeLevel:
    """One level of the tree merge. Routes each entry to the peer whose id matches its digest on the ``bits`` mask."""

    best: Callable[[int, int], int]
    bits: int

    def merge_and_send(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        pages = (
            page
            for batch in batches
            for page in zip(batch["node"].to_pylist(), batch["entries"])
        )
        for node, node_pages in groupby(pages, itemgetter(0)):
            yield from self.send(
                node, _merge_pages(page.values for _, page in node_pages)
            )

    def send(self, node: int, entries: Iterable[Entry]) -> Iterator[pa.RecordBatch]:
        """Deduplicate digest-sorted entries and partition them into one paged run per peer of ``node``."""
        pages = defaultdict(list)
        page_sizes = defaultdict(int)
        for entry in self._one_per_text(entries):
            peer = (node & ~self.bits) | (entry[0] & self.bits)
            pages[peer].append(entry)
            page_sizes[peer] += _ENTRY_BYTES + len(entry[1])
            if page_sizes[peer] >= PAGE_BYTES:
                yield _build_page_batch({peer: pages.pop(peer)})
                page_sizes[peer] = 0
        if pages:
            yield _build_page_batch(pages)

    def _one_per_text(self, entries: Iterable[Entry]) -> Iterator[Entry]:
        for digest, digest_entries in groupby(entries, itemgetter(0)):
            groups = {}
            for _, text, keep_id, size in digest_entries:
                prev_id, prev_size = groups.get(text, (keep_id, 0))
                groups[text] = self.best(prev_id, keep_id), prev_size + size
            for text, group in groups.items():
                yield digest, text, *group


def _build_page_batch(pages_by_node: dict[int, list[Entry]]) -> pa.RecordBatch:
    pages = list(pages_by_node.values())
    first_digests = [page[0][0] for page in pages]
    entries = pa.array(pages, pa.list_(_ARROW_ENTRY_TYPE))
    return pa.record_batch(
        {"node": list(pages_by_node), "first_digest": first_digests, "entries": entries}
    )


def _merge_pages(pages: Iterable[pa.StructArray]) -> Iterator[Entry]:
    """K-way merge sorted pages. The pages must arrive ordered by their first digest."""
    heap: list[tuple[int, int, Entry, Iterator[Entry]]] = []

    def pop_up_to(max_digest: float) -> Iterator[Entry]:
        while heap and heap[0][0] <= max_digest:
            _, page_index, entry, page_iter = heapq.heappop(heap)
            yield entry
            if next_entry := next(page_iter, None):
                heapq.heappush(heap, (next_entry[0], page_index, next_entry, page_iter))

    for page_index, page in enumerate(pages):
        page_iter = iter_rows([pa.RecordBatch.from_struct_array(page)])
        first_entry = next(page_iter)
        yield from pop_up_to(first_entry[0])
        heapq.heappush(heap, (first_entry[0], page_index, first_entry, page_iter))
    yield from pop_up_to(float("inf"))
