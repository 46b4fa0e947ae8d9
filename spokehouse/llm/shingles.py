"""Encode each document's word shingles as a compact, globally ordered set of tokens.

Computing the document frequency of every shingle allows two lossless optimizations. A shingle that
occurs in only one document cannot be part of any intersection, so it only counts toward the set size.
Shingles that occur in exactly the same documents always match together, so they are collapsed into a
single token weighted by the number of shingles.

A token is an integer whose top byte increases with its document frequency, so sorting in ascending
order puts rare tokens first.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, shiftright

from spokehouse.llm.arrays import (
    to_list_array,
    offsets_from_sizes,
    hash64,
    group_ids_from_offsets,
    concat_ranges,
    find_run_offsets,
    weighted_min_hash,
)
from spokehouse.llm.parcels import PackedShuffle, shard_count
from spokehouse.llm.tasks import map_batches, map_partitions, store
from spokehouse.llm.words import LOWERCASE_TABLE, Words

# A shingle is hot if it occurs in at least this many documents of one batch. To avoid skew, the hottest
# are never grouped by shingle: each keeps its own token. This affects performance, but not the overlaps.
HOT_DOC_FREQUENCY = 8
MAX_HOT_SHINGLES = 1 << 18
ANCHORS_PER_SET = 2

_HOT_FLAG = np.uint64(1 << 62)


@dataclass(frozen=True)
class ShingleSets:
    """The shingle sets of a corpus.

    ``sizes`` has one row per document: ``doc_id``, and the ``size`` and ``digest`` of its set.

    ``shared`` has one row per document that shares a shingle: ``doc_id``, the ``tokens`` and ``rests``
    (suffix sums of the weights) of :class:`~spokehouse.llm.set_trie.TokenSet`, and ``homes``, a few
    anchor tokens chosen by weighted MinHash that similar sets are likely to have in common.
    """

    sizes: DataFrame
    shared: DataFrame


def build_shingle_sets(documents: DataFrame, words_per_shingle: int) -> ShingleSets:
    texts = documents.select("doc_id", "text")
    spark = texts.sparkSession
    profile = store(
        map_partitions(
            texts,
            lambda batches: _profile_shingles(batches, words_per_shingle),
            "doc_id BIGINT, digest BINARY, hot_shingle BIGINT, size BIGINT",
        )
    )
    sizes = profile.filter("doc_id IS NOT NULL").select("doc_id", "size", "digest")
    hot_broadcast = spark.sparkContext.broadcast(_select_hot_shingles(profile))
    num_shards = shard_count(spark, sizes.agg(F.sum("size")).first()[0] or 0)
    posting_shuffle = PackedShuffle(
        {"shingle": np.uint64, "doc_id": np.int64}, num_shards
    )
    token_shuffle = PackedShuffle(
        {"doc_id": np.int64, "token": np.int64, "weight": np.int32}, num_shards
    )

    def emit_postings(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, text_idx = _distinct_shingles(batch["text"], words_per_shingle)
        doc_id = batch["doc_id"].to_numpy()[text_idx]
        hot_shingles, hot_tokens = hot_broadcast.value
        hot_idx = pc.index_in(shingles, pa.array(hot_shingles)).fill_null(-1).to_numpy()
        is_hot = hot_idx >= 0
        shard_key = shingles.copy()
        shard_key[is_hot], shingles[is_hot] = (
            hash64(doc_id[is_hot]),
            hot_tokens[hot_idx[is_hot]],
        )
        return posting_shuffle.pack(shard_key, shingle=shingles, doc_id=doc_id)

    def emit_tokens(shingle: np.ndarray, doc_id: np.ndarray) -> pa.RecordBatch:
        doc_id, token, weight = _find_shared_tokens(shingle, doc_id)
        return token_shuffle.pack(
            hash64(doc_id), doc_id=doc_id, token=token, weight=weight
        )

    packed_tokens = posting_shuffle.deliver(
        map_batches(texts, emit_postings, posting_shuffle.schema),
        emit_tokens,
        token_shuffle.schema,
    )
    schema = (
        "doc_id BIGINT, tokens ARRAY<BIGINT>, rests ARRAY<BIGINT>, homes ARRAY<BIGINT>"
    )
    return ShingleSets(
        sizes, token_shuffle.deliver(packed_tokens, _build_ordered_sets, schema)
    )


def frequency_bucket(token: Column) -> Column:
    """Return a bucket id shared by tokens with a similar document frequency."""
    return shiftright(token, 56)


def _distinct_shingles(
    texts: pa.Array, words_per_shingle: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 62-bit hashes of each text's distinct shingles, and the text index of each hash."""
    words = Words(texts, LOWERCASE_TABLE)
    lengths = np.clip(words.counts, 1, words_per_shingle)
    counts = words.counts - lengths + 1
    shingles = (
        words.hash_runs(
            concat_ranges(words.bounds[:-1], counts), np.repeat(lengths, counts)
        )
        >> 2
    )
    offsets = offsets_from_sizes(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    text_idx = group_ids_from_offsets(offsets)
    distinct_idx = find_run_offsets(shingles, text_idx)[:-1]
    return shingles[distinct_idx], text_idx[distinct_idx]


def _profile_shingles(
    batches: Iterator[pa.RecordBatch], words_per_shingle: int
) -> Iterator[pa.RecordBatch]:
    """For each batch, yield a row per document (set size, digest) and per hot shingle (document frequency)."""
    column_names = ["doc_id", "digest", "hot_shingle", "size"]
    for batch in batches:
        shingles, text_idx = _distinct_shingles(batch["text"], words_per_shingle)
        sizes = np.bincount(text_idx, minlength=len(batch))
        digests = [
            xxhash.xxh3_128_digest(shingle_set)
            for shingle_set in np.split(shingles, np.cumsum(sizes))[:-1]
        ]
        null_shingles = pa.nulls(len(batch), pa.int64())
        yield pa.record_batch(
            [batch["doc_id"], pa.array(digests, pa.binary()), null_shingles, sizes],
            column_names,
        )

        shingles, doc_freq = np.unique(shingles.view(np.int64), return_counts=True)
        hot_idx = np.flatnonzero(doc_freq >= HOT_DOC_FREQUENCY)
        null_doc_columns = pa.nulls(len(hot_idx), pa.int64()), pa.nulls(
            len(hot_idx), pa.binary()
        )
        yield pa.record_batch(
            [*null_doc_columns, shingles[hot_idx], doc_freq[hot_idx]], column_names
        )


def _select_hot_shingles(profile: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``MAX_HOT_SHINGLES`` hot shingles and their tokens, which sort after all other tokens.

    They are ranked by document frequency, so the shingles of a passage stay adjacent and share a trie path.
    """
    top_shingles = (
        profile.filter("hot_shingle IS NOT NULL")
        .groupBy("hot_shingle")
        .agg(F.sum("size").alias("holders"))
        .orderBy(desc("holders"), "hot_shingle")
        .limit(MAX_HOT_SHINGLES)
        .toArrow()
    )
    shingles = top_shingles["hot_shingle"].to_numpy().astype(np.uint64)
    rank = np.arange(len(shingles), dtype=np.uint64)[::-1]
    return (
        shingles,
        _encode_token(rank << 8, top_shingles["holders"].to_numpy()) | _HOT_FLAG,
    )


def _encode_token(key: np.ndarray, doc_freq: np.ndarray) -> np.ndarray:
    top_byte = np.minimum(2 * np.log2(doc_freq), 63).astype(np.uint64)
    return top_byte << 56 | key >> 8


def _find_shared_tokens(
    shingle: np.ndarray, doc_id: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the document ids, tokens and weights for the hot or shared shingles of a shard."""
    order = np.argsort(shingle)
    offsets = find_run_offsets(shingle[order])
    distinct = shingle[order[offsets[:-1]]]
    doc_freq = np.diff(offsets)
    selected_idx = np.flatnonzero((doc_freq > 1) | (distinct >= _HOT_FLAG))
    distinct = distinct[selected_idx]
    doc_freq = doc_freq[selected_idx]
    doc_id = doc_id[order[concat_ranges(offsets[selected_idx], doc_freq)]]
    doc_set_hash = np.add.reduceat(hash64(doc_id), offsets_from_sizes(doc_freq)[:-1])
    token = np.where(
        distinct >= _HOT_FLAG, distinct, _encode_token(doc_set_hash, doc_freq)
    ).view(np.int64)
    return _sum_weights(
        doc_id, np.repeat(token, doc_freq), np.ones(len(doc_id), np.int32)
    )


def _sum_weights(
    doc_id: np.ndarray, token: np.ndarray, weight: np.ndarray
) -> tuple[np.ndarray, ...]:
    order = np.lexsort((token, doc_id))
    doc_id, token = doc_id[order], token[order]
    group_starts = find_run_offsets(doc_id, token)[:-1]
    return (
        doc_id[group_starts],
        token[group_starts],
        np.add.reduceat(weight[order], group_starts),
    )


def _build_ordered_sets(
    doc_id: np.ndarray, token: np.ndarray, weight: np.ndarray
) -> pa.RecordBatch:
    doc_id, token, weight = _sum_weights(doc_id, token, weight)
    offsets = find_run_offsets(doc_id)
    prefix_sums = offsets_from_sizes(weight)
    suffix_sums = (
        np.repeat(prefix_sums[offsets[1:]], np.diff(offsets)) - prefix_sums[:-1]
    )
    anchors = np.column_stack(
        [
            weighted_min_hash(token, weight, offsets, seed)
            for seed in range(ANCHORS_PER_SET)
        ]
    )
    return pa.record_batch(
        {
            "doc_id": doc_id[offsets[:-1]],
            "tokens": to_list_array(token, offsets),
            "rests": to_list_array(suffix_sums, offsets),
            "homes": to_list_array(
                anchors.ravel(), ANCHORS_PER_SET * np.arange(len(offsets))
            ),
        }
    )
