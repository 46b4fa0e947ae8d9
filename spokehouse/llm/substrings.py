"""Exact substring deduplication: remove passages that already occur in an earlier document.

Candidates are found with difference-cover anchors. A difference cover of a period is a set of residues
whose pairwise differences produce every residue. Whatever the offset between two copies of a passage,
they therefore land on cover positions together within one period. So only the n-grams of
``window - period + 1`` words that start at those positions are hashed (about a fifth of the total),
and every repeated window still contains an anchor shared with another document.

Shared anchors are then extended to the full windows around them, and only those windows are matched.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, octet_length

from spokehouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    offsets_from_sizes,
    group_sums,
    hash64,
    concat_ranges,
    find_run_offsets,
)
from spokehouse.llm.corpus import to_documents, join_by_id
from spokehouse.llm.parcels import PackedShuffle, shard_count
from spokehouse.llm.tasks import map_batches, map_columns, store
from spokehouse.llm.words import Words
from spokehouse.operators.tuning import with_optimizer_barrier

# Perfect difference sets (the smallest possible covers), keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

_REMOVAL_SCHEMA = "n_words BIGINT, n_removed BIGINT, kept_text STRING"
_MIN_BYTES_PER_WORD = 2


def find_repeated_passages(
    docs: DataFrame, *, window: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` and ``kept_text`` per document.

    A word is removed if it is part of an n-gram of ``window`` words that also occurs in a document with
    a smaller id. N-grams are matched against the original input, and repeats within a single document
    are kept. A span is the zero-based word range from ``start`` to ``end`` (exclusive), and is removed
    together with its trailing whitespace.

    Texts are never truncated, and nothing is removed from null, empty or short ones. Rows with a null id
    are dropped, rows with the same id count as one document, and other columns are ignored. Empty input
    gives an empty result.
    """
    return _cut(_with_repeated_spans(to_documents(docs, id_col, text_col), window))


def drop_repeated_passages(
    docs: DataFrame, *, window: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove the passages found by :func:`find_repeated_passages`, preserving all input columns.

    Documents that have all their words removed are dropped. Null texts become empty strings.
    """
    text_field = f"`{text_col}`"
    documents = to_documents(docs, id_col, text_col)
    metadata = documents.select(
        "doc_id", col("row").withField(text_field, lit("")).alias("row")
    )
    deduplicated = _cut(join_by_id(_with_repeated_spans(documents, window), metadata))
    filtered = with_optimizer_barrier(deduplicated).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return filtered.withColumn(
        "row", col("row").withField(text_field, col("kept_text"))
    ).select("row.*")


def _with_repeated_spans(documents: DataFrame, window: int) -> DataFrame:
    """Return each text with the ``spans`` to remove. Both joins against the texts reuse the same shuffle."""
    if window < 1:
        raise ValueError("a window needs a word at least")
    texts = documents.select("doc_id", "text")
    repeated_spans = _find_repeated_windows(
        texts, _find_candidate_spans(texts, window), window
    )
    return join_by_id(texts, repeated_spans, "left").withColumn(
        "spans", coalesce("spans", array())
    )


def _cut(texts: DataFrame) -> DataFrame:
    with_result = texts.withColumn(
        "result", map_columns(_remove_spans, _REMOVAL_SCHEMA, "text", "spans")
    )
    return with_result.select(*texts.drop("text", "spans").columns, "result.*", "spans")


def _find_candidate_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return, per document, the start position ranges of windows that share an anchor with another document."""
    period = max(
        cover_period
        for cover_period in DIFFERENCE_COVERS
        if cover_period <= max(1, 2 * window // 3)
    )
    anchor_length = window - period + 1
    in_cover = np.isin(np.arange(period), DIFFERENCE_COVERS[period])

    def select_anchors(
        _: pa.RecordBatch, words: Words
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = np.where(words.counts >= window, words.counts - anchor_length + 1, 0)
        position = concat_ranges(0, counts)
        is_anchor = in_cover[position % period]
        return np.repeat(np.arange(len(counts)), counts)[is_anchor], position[is_anchor]

    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    max_anchors = int(text_bytes / _MIN_BYTES_PER_WORD * in_cover.mean())
    matcher = _NgramMatcher(
        anchor_length, select_anchors, reports_first=True, span=(1 - period, 1)
    )
    return store(matcher.run(texts, max_anchors))


def _find_repeated_windows(
    texts: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Return, per document, the word spans covered by candidate windows that occur in an earlier document."""

    def select_windows(
        batch: pa.RecordBatch, words: Words
    ) -> tuple[np.ndarray, np.ndarray]:
        text_idx, start, end = _flatten_spans(batch["spans"])
        counts = np.minimum(end, words.counts[text_idx] - window + 1) - start
        return np.repeat(text_idx, counts), concat_ranges(start, counts)

    max_windows = (
        candidates.select(inline("spans")).selectExpr("sum(end - start)").first()[0]
        or 0
    )
    matcher = _NgramMatcher(
        window, select_windows, reports_first=False, span=(0, window)
    )
    return matcher.run(join_by_id(texts, candidates), max_windows)


@dataclass(frozen=True)
class _NgramMatcher:
    """Matches n-grams of ``length`` words across documents.

    ``choose`` selects the n-grams to compare, as text indices and word positions. An n-gram is reported
    if it occurs in an earlier document or, with ``reports_first``, in any other document. Each match
    is reported as the range ``span``, relative to the n-gram's position.
    """

    length: int
    choose: Callable[[pa.RecordBatch, Words], tuple[np.ndarray, np.ndarray]]
    reports_first: bool
    span: tuple[int, int]

    def run(self, texts: DataFrame, max_ngrams: int) -> DataFrame:
        num_shards = shard_count(texts.sparkSession, max_ngrams)
        match_shuffle = PackedShuffle(
            {"doc_id": np.int64, "position": np.int32}, num_shards
        )
        ngram_shuffle = PackedShuffle(
            {"key": np.uint64, "settled": np.bool_, **match_shuffle.fields}, num_shards
        )

        def emit_ngrams(batch: pa.RecordBatch) -> pa.RecordBatch:
            words = Words(batch["text"])
            text_idx, position = self.choose(batch, words)
            doc_id = batch["doc_id"].to_numpy()[text_idx]
            ngram_starts = words.bounds[text_idx] + position
            # A second hash selects the shard, so a key only has to be unique among the n-grams of one shard.
            key, shard_key = (
                words.hash_runs(ngram_starts, self.length, seed) for seed in (0, 1)
            )
            # Send an n-gram to its shard only for its earliest document in the batch, to avoid skew on hot passages.
            matched_in_batch, is_repeat = self._match(key, doc_id)
            shard_key[is_repeat] = hash64(
                doc_id[is_repeat] + position[is_repeat] // 1024
            )
            return ngram_shuffle.pack(
                shard_key,
                key=key,
                settled=matched_in_batch,
                doc_id=doc_id,
                position=position,
            )

        def emit_matches(
            key: np.ndarray,
            settled: np.ndarray,
            doc_id: np.ndarray,
            position: np.ndarray,
        ):
            is_match = settled | self._match(key, doc_id)[0]
            return match_shuffle.pack(
                hash64(doc_id[is_match]),
                doc_id=doc_id[is_match],
                position=position[is_match],
            )

        # Shard keys depend on which rows share a batch, so a retried task must produce the same batches.
        packed_ngrams = map_batches(
            texts.sortWithinPartitions("doc_id"), emit_ngrams, ngram_shuffle.schema
        )
        packed_matches = ngram_shuffle.deliver(
            packed_ngrams, emit_matches, match_shuffle.schema
        )
        schema = "doc_id BIGINT, spans ARRAY<STRUCT<start: INT, end: INT>>"
        return match_shuffle.deliver(packed_matches, self._merge_spans, schema)

    def _match(
        self, key: np.ndarray, doc_id: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks: the n-grams to report, and the n-grams that occur in an earlier document."""
        order = np.argsort(key)
        offsets = find_run_offsets(key[order])
        min_doc_id, max_doc_id = (
            ufunc.reduceat(doc_id[order], offsets[:-1])
            for ufunc in (np.minimum, np.maximum)
        )
        is_shared, is_repeat = np.empty((2, len(key)), bool)
        is_shared[order] = np.repeat(min_doc_id < max_doc_id, np.diff(offsets))
        is_repeat[order] = np.repeat(min_doc_id, np.diff(offsets)) < doc_id[order]
        return is_shared if self.reports_first else is_repeat, is_repeat

    def _merge_spans(self, doc_id: np.ndarray, position: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((position, doc_id))
        doc_id, position = doc_id[order], position[order]
        start = np.maximum(position + self.span[0], 0)
        end = position + self.span[1]
        span_offsets = find_run_offsets(
            doc_id, offsets_from_sizes(start[1:] > end[:-1])
        )
        spans = pa.StructArray.from_arrays(
            [start[span_offsets[:-1]], end[span_offsets[1:] - 1]], ["start", "end"]
        )
        doc_id = doc_id[span_offsets[:-1]]
        doc_offsets = find_run_offsets(doc_id)
        return pa.record_batch(
            {
                "doc_id": doc_id[doc_offsets[:-1]],
                "spans": to_list_array(spans, doc_offsets),
            }
        )


def _flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Return the text index, start and end of every span as flat arrays."""
    start, end = spans.flatten().flatten()
    return spans.value_parent_indices().to_numpy(), start.to_numpy(), end.to_numpy()


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words = Words(texts)
    text_idx, start, end = _flatten_spans(spans)
    start_byte = words.starts[words.bounds[text_idx] + start]
    next_word_byte = np.append(words.starts, len(words.data))[
        words.bounds[text_idx] + end
    ]
    byte_lengths = (
        np.minimum(next_word_byte, words.byte_bounds[text_idx + 1]) - start_byte
    )
    span_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    kept_bytes = np.delete(words.data, concat_ranges(start_byte, byte_lengths))
    kept_texts = to_binary_array(
        kept_bytes, words.byte_bounds - offsets_from_sizes(byte_lengths)[span_offsets]
    ).view(pa.string())
    return pa.StructArray.from_arrays(
        [words.counts, group_sums(end - start, span_offsets), kept_texts],
        ["n_words", "n_removed", "kept_text"],
    )
