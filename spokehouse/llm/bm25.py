"""BM25 scoring with corpus-wide statistics and a per-shard inverted index."""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spokehouse.llm.arrays import offsets_from_sizes, concat_ranges, find_run_offsets
from spokehouse.llm.tasks import map_partitions
from spokehouse.llm.words import Words

# Terms are hashed to this many bits, which caps the size of the document frequency table for any corpus.
TERM_BITS = 21
# Standard values for the BM25 parameters k1 and b.
BM25_K1 = 1.2
BM25_B = 0.75

_NUM_TERM_BUCKETS = 1 << TERM_BITS
_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)


class Postings(NamedTuple):
    """Distinct (document, term) pairs, ordered by document, with BM25 weights and term frequencies."""

    text: np.ndarray
    term: np.ndarray
    weight: np.ndarray
    frequency: np.ndarray | None = None


@dataclass(frozen=True)
class Bm25:
    """Corpus statistics for BM25 scoring. ``holders`` is the document frequency of each term.

    Terms are lowercased words, split on ASCII punctuation.
    """

    holders: np.ndarray
    documents: int
    words: int
    text_bytes: int

    @classmethod
    def of(cls, documents: DataFrame) -> "Bm25":
        partition_stats = map_partitions(
            documents.select("text"), _compute_partition_stats, "slot INT, count BIGINT"
        )
        doc_freq = np.zeros(_NUM_TERM_BUCKETS, np.float32)
        totals = np.zeros(3, np.int64)
        for batch in (
            partition_stats.groupBy("slot").sum("count").toArrow().to_batches()
        ):
            slot, count = (column.to_numpy() for column in batch.columns)
            is_term = slot < _NUM_TERM_BUCKETS
            doc_freq[slot[is_term]], totals[slot[~is_term] - _NUM_TERM_BUCKETS] = (
                count[is_term],
                count[~is_term],
            )
        return cls(doc_freq, *totals.tolist())

    def postings(self, texts: pa.Array) -> Postings:
        words = Words(texts, _NORMALIZATION_TABLE)
        doc_ids, term_ids, term_freq = _count_terms(words)
        doc_freq = self.holders[term_ids].astype(np.float64)
        idf = np.log1p(
            (np.maximum(self.documents - doc_freq, 0) + 0.5) / (doc_freq + 0.5)
        )
        relative_length = words.counts * (self.documents / max(self.words, 1))
        length_norm = BM25_K1 * (1 - BM25_B + BM25_B * relative_length)
        weights = idf * term_freq * (BM25_K1 + 1) / (term_freq + length_norm[doc_ids])
        return Postings(
            doc_ids.astype(np.int32),
            term_ids.astype(np.int32),
            weights.astype(np.float32),
            term_freq,
        )

    def leads(self, postings: Postings, num_docs: int) -> np.ndarray:
        """Return each document's top term by term frequency times document frequency; 0 if it has none."""
        tf_df = (postings.frequency * self.holders[postings.term]).astype(np.float32)
        keys = np.zeros(num_docs, np.int64)
        np.maximum.at(
            keys,
            postings.text,
            tf_df.view(np.int32) * np.int64(_NUM_TERM_BUCKETS) + postings.term,
        )
        return (keys % _NUM_TERM_BUCKETS).astype(np.int32)


class InvertedIndex:
    """Posting lists for ``num_docs`` documents, any of which can be used as the query."""

    def __init__(self, postings: Postings, num_docs: int):
        self._texts = num_docs
        order = np.argsort(postings.term)
        self._holder = postings.text[order]
        self._weight = postings.weight[order]
        offsets = find_run_offsets(postings.term[order])
        self._starts = offsets[:-1]
        self._sizes = np.diff(offsets)
        self._terms = postings.term[order[self._starts]]
        list_ids = np.empty(len(order), np.int32)
        list_ids[order] = np.repeat(
            np.arange(len(self._sizes), dtype=np.int32), self._sizes
        )
        is_shared = self._sizes[list_ids] > 1
        self._query_lists = list_ids[is_shared]
        self._query_bounds = offsets_from_sizes(
            np.bincount(postings.text[is_shared], minlength=num_docs)
        ).tolist()

    def scores(self, query_doc_id: int) -> np.ndarray:
        """Score every document against the query document, ignoring terms that occur only in the query."""
        list_ids = self._query_lists[
            self._query_bounds[query_doc_id] : self._query_bounds[query_doc_id + 1]
        ]
        hits = concat_ranges(self._starts[list_ids], self._sizes[list_ids])
        return np.bincount(self._holder[hits], self._weight[hits], self._texts)


def _count_terms(words: Words) -> tuple[np.ndarray, ...]:
    term_ids = (words.hashes >> (64 - TERM_BITS)).view(np.int64)
    doc_term_keys, term_freq = np.unique(
        words.texts * _NUM_TERM_BUCKETS + term_ids, return_counts=True
    )
    return (
        doc_term_keys >> TERM_BITS,
        doc_term_keys & (_NUM_TERM_BUCKETS - 1),
        term_freq,
    )


def _compute_partition_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's document frequencies, plus its document, word and byte counts in three extra slots."""
    totals = np.zeros(_NUM_TERM_BUCKETS + 3, np.int64)
    for batch in batches:
        words = Words(batch["text"], _NORMALIZATION_TABLE)
        np.add.at(totals, _count_terms(words)[1], 1)
        totals[_NUM_TERM_BUCKETS:] += len(batch), len(words.starts), len(words.data)
    slots = np.flatnonzero(totals)
    yield pa.record_batch({"slot": slots.astype(np.int32), "count": totals[slots]})
