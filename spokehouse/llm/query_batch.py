"""Score documents against a batch of BM25 queries by joining their postings on term."""

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa

from spokehouse.llm.arrays import (
    to_binary_array,
    offsets_from_sizes,
    group_ids_from_offsets,
    concat_ranges,
    get_bytes_and_offsets,
    find_run_offsets,
)
from spokehouse.llm.bm25 import TERM_BITS

_NUM_TERM_BUCKETS = 1 << TERM_BITS
# Terms shared by more than this fraction of query-document pairs are cheaper to score by matrix
# multiplication than by posting list.
_DENSE_TERM_FRACTION = 1 / 80
_MAX_DENSE_TERMS = 4096
_MIN_GROUP_FRACTION = 1 / 64
_HITS_AT_ONCE = 1 << 21


class QueryBatch:
    """A batch of queries, each a set of distinct ``terms``, with an inverted index from term to queries.

    Consecutive queries with equal ``leads`` form groups, which tend to correspond to languages. A frequent
    term's primary group is the one whose queries contain it most often. Matrix multiplication covers only
    that group, unless the term is global (also common in the other queries). Grouping does not affect scores.
    """

    def __init__(self, terms: np.ndarray, offsets: np.ndarray, leads: np.ndarray):
        self.size = len(leads)
        self._query_type = np.min_scalar_type(self.size)
        self._terms, query_ids, list_offsets = _inverted(terms, offsets)
        list_sizes = np.diff(list_offsets)

        run_offsets = find_run_offsets(leads)
        large_runs = np.flatnonzero(
            np.diff(run_offsets) >= _MIN_GROUP_FRACTION * self.size
        )
        self._group_bounds = np.unique(
            [0, *run_offsets[large_runs], *run_offsets[large_runs + 1], self.size]
        )
        self._frequent = np.argsort(-list_sizes)[:_MAX_DENSE_TERMS]
        list_bytes, _ = get_bytes_and_offsets(
            to_binary_array(query_ids, list_offsets).take(self._frequent)
        )
        frequent_query_ids = list_bytes.view(self._query_type)
        num_groups = len(self._group_bounds) - 1
        group_ids = group_ids_from_offsets(self._group_bounds).astype(self._query_type)[
            frequent_query_ids
        ]
        flat_indices = np.repeat(
            np.arange(len(self._frequent)) * num_groups, list_sizes[self._frequent]
        )
        flat_indices += group_ids
        query_counts = np.bincount(
            flat_indices, minlength=len(self._frequent) * num_groups
        ).reshape(-1, num_groups)
        self._homes = query_counts.argmax(axis=1)
        primary_counts = query_counts.max(axis=1)
        primary_sizes = np.diff(self._group_bounds)[self._homes]
        other_counts = list_sizes[self._frequent] - primary_counts
        self._shares = np.array(
            [
                primary_counts / primary_sizes,
                other_counts / np.maximum(self.size - primary_sizes, 1),
            ]
        )

        # Posting list order: frequent terms excluding their primary groups, all full lists, one empty list.
        primary_group_ids = self._homes.astype(self._query_type).repeat(
            list_sizes[self._frequent]
        )
        self._queries = np.concatenate(
            [frequent_query_ids[group_ids != primary_group_ids], query_ids]
        )
        self._sizes = np.concatenate([other_counts, list_sizes, [0]]).astype(
            self._query_type
        )

    def scores(
        self, terms: np.ndarray, weights: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return a document-by-query score matrix, given the documents' ``terms`` and their ``weights``."""
        num_docs = len(offsets) - 1
        num_frequent = len(self._frequent)
        list_ids = self._list_of.take(terms)
        # Rare terms share one sentinel id, and all non-dense terms share an unused extra row of the matrix.
        frequent_ids = np.minimum(list_ids, num_frequent, dtype=np.intp)
        doc_freqs = np.bincount(frequent_ids, minlength=num_frequent)[:num_frequent]
        is_dense, is_global = doc_freqs * self._shares > _DENSE_TERM_FRACTION * num_docs
        dense_ids = np.flatnonzero(is_dense | is_global)
        rows = np.full(num_frequent + 1, len(dense_ids))
        rows[dense_ids] = np.arange(len(dense_ids))
        matrix = np.zeros((len(dense_ids) + 1, num_docs), weights.dtype)
        matrix.ravel()[
            (rows * num_docs).take(frequent_ids) + group_ids_from_offsets(offsets)
        ] = weights
        scores = self._products(matrix, dense_ids, is_global[dense_ids])

        partial_lists = np.arange(num_frequent)
        full_lists = self._frequent + num_frequent
        empty_list = len(self._sizes) - 1
        remaining_lists = np.select(
            [is_global, is_dense], [empty_list, partial_lists], full_lists
        )
        list_ids += (
            np.append(remaining_lists - partial_lists, 0)
            .astype(list_ids.dtype)
            .take(frequent_ids)
        )
        self._add_hits(scores, list_ids, weights, offsets)
        return scores

    def _products(
        self, weights: np.ndarray, dense_ids: np.ndarray, is_global: np.ndarray
    ) -> np.ndarray:
        """Score the dense terms, one per row of ``weights``, in their primary group or, if global, in all groups."""
        scores = np.empty((weights.shape[1], self.size))
        primary_groups = self._homes[dense_ids]
        for group_id, group_slice in enumerate(_iter_slices(self._group_bounds)):
            term_rows = np.flatnonzero(is_global | (primary_groups == group_id))
            indicators = self._asks[dense_ids[term_rows], group_slice].astype(
                np.float64
            )
            np.matmul(
                weights[term_rows].astype(np.float64).T,
                indicators,
                out=scores[:, group_slice],
            )
        return scores

    def _add_hits(
        self,
        scores: np.ndarray,
        list_ids: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
    ) -> None:
        """Add each term weight to its document's score for every query in that term's posting list."""
        sizes = self._sizes.take(list_ids)
        matched = np.flatnonzero(sizes > 0)
        sizes = sizes.take(matched).astype(np.intp)
        weights = weights.take(matched).astype(np.float64)
        list_ids = list_ids.take(matched)
        offsets = matched.searchsorted(offsets)
        hit_offsets = offsets_from_sizes(sizes)
        chunk_starts = hit_offsets.searchsorted(
            np.arange(0, hit_offsets[-1], _HITS_AT_ONCE)
        )
        for start, end in pairwise([*chunk_starts, len(list_ids)]):
            query_ids = self._askers(list_ids[start:end])
            chunk_offsets = offsets.clip(start, end)
            chunk_hit_offsets = hit_offsets[chunk_offsets] - hit_offsets[start]
            for row, postings, hits in zip(
                scores, _iter_slices(chunk_offsets), _iter_slices(chunk_hit_offsets)
            ):
                if postings.start < postings.stop:
                    np.add.at(
                        row,
                        query_ids[hits].astype(np.intp),
                        weights[postings].repeat(sizes[postings]),
                    )

    def _askers(self, list_ids: np.ndarray) -> np.ndarray:
        return get_bytes_and_offsets(self._lists.take(list_ids))[0].view(
            self._query_type
        )

    @cached_property
    def _lists(self) -> pa.LargeBinaryArray:
        return to_binary_array(self._queries, offsets_from_sizes(self._sizes)).cast(
            pa.large_binary()
        )

    @cached_property
    def _list_of(self) -> np.ndarray:
        list_id_by_term = np.full(_NUM_TERM_BUCKETS, len(self._sizes) - 1, np.int32)
        list_id_by_term[self._terms] = np.arange(len(self._terms)) + len(self._frequent)
        list_id_by_term[self._terms[self._frequent]] = np.arange(len(self._frequent))
        return list_id_by_term

    @cached_property
    def _asks(self) -> np.ndarray:
        """Indicator matrix with one row per frequent term and a 1 for each query that contains it."""
        full_lists = self._frequent + len(self._frequent)
        indicators = np.zeros((len(full_lists), self.size), np.uint8)
        indicators[
            group_ids_from_offsets(offsets_from_sizes(self._sizes[full_lists])),
            self._askers(full_lists),
        ] = 1
        return indicators


def _inverted(
    terms: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build an inverted index: the distinct terms, their posting lists of query ids, and the list offsets."""
    num_queries = len(offsets) - 1
    query_ids = np.arange(num_queries, dtype=np.min_scalar_type(num_queries))
    keys = terms.astype(np.min_scalar_type(_NUM_TERM_BUCKETS * num_queries - 1))
    keys *= num_queries
    keys += query_ids.repeat(np.diff(offsets))
    keys.sort()
    postings = (keys % num_queries).astype(query_ids.dtype)
    keys //= num_queries
    list_offsets = find_run_offsets(keys)
    return keys[list_offsets[:-1]].astype(np.int32), postings, list_offsets


def _iter_slices(offsets: np.ndarray) -> Iterator[slice]:
    return starmap(slice, pairwise(offsets.tolist()))
