"""Pack documents into training sequences alongside their lexical neighbours.

Each sequence starts with a seed document and is filled with the seed's highest-scoring unused neighbours
from the whole corpus. A neighbour that does not fit is split, and its remainder is used later as a seed
or neighbour, so only the last sequence needs padding.

Seeds query all index shards in batches, then take their neighbours in turn. A seed whose results were
consumed by other seeds queries again. Texts and tokens stay on the executors, and the placements of
finished pieces are written to shared storage; the driver keeps only a few numbers per document. Scoring
is quadratic in the number of documents.
"""

from array import array
from collections import deque
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
)

from spokehouse.llm.arrays import (
    to_binary_array,
    offsets_from_sizes,
    get_bytes_and_offsets,
)
from spokehouse.llm.bm25 import Bm25
from spokehouse.llm.corpus import to_documents, join_by_id
from spokehouse.llm.retrieval import Ranking, ShardedIndex
from spokehouse.llm.tasks import (
    map_batches,
    release_finished_jobs,
    releasing_shuffles,
    store,
)
from spokehouse.llm.tokenizing import Encoder
from spokehouse.operators.tuning import repartition_small_input
from spokehouse.sources.workspace import materialized, generate_temp_path

PIECE_SCHEMA = """
    doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, sequence_id BIGINT, offset BIGINT,
    score DOUBLE, ids BINARY"""

# Maximum number of seeds per batched search, and of results across all of those seeds.
SEEDS_PER_SEARCH = 2048
ANSWERS_PER_SEARCH = 1 << 19

_TOKEN_SCHEMA = "doc_id BIGINT, doc_tokens BIGINT, ids BINARY"
_POSTING_SCHEMA = "doc_id BIGINT, bytes BIGINT, is_linked BOOLEAN, terms BINARY, weights BINARY, lead INT"
_PIECES_PER_WRITE = 1 << 15
# Even an empty document counts towards shard size, since every query scores all documents in the shard.
_MIN_DOCUMENT_BYTES = 512
_SEQUENCE_BITS = 32
# Cap the free capacity of open sequences at this fraction of the remaining tokens, so seeds still have a choice.
_OPEN_FRACTION = 1 / 8


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    sequence_length: int = 1024,
    separator_id: int = 0,
    shard_bytes: int = 6 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack documents into sequences, returning one row per piece. Every token is in exactly one piece.

    A document is encoded as the token ids of its full text plus ``separator_id``, ``doc_tokens`` in total.
    A piece holds ``length`` of them from ``start``, as little-endian 32-bit ``ids``, and is placed at
    ``offset`` in ``sequence_id``. ``score`` is the document's BM25 score against all distinct terms
    of the seed that retrieved it, using corpus-wide term statistics. Ties go to the smaller id.
    Both the index and the sequences are split into shards of about ``shard_bytes`` of text.

    A null or empty text yields only the separator, and a long text spans several sequences. Rows
    without an id are dropped, rows with the same id count as one document, other columns are ignored, and
    empty input gives empty output. The result does not depend on how the input is partitioned.
    """
    if sequence_length < 1:
        raise ValueError("a sequence needs a token at least")
    texts = to_documents(docs, id_col, text_col).select("doc_id", "text")
    bm25 = texts.sparkSession.sparkContext.broadcast(Bm25.of(texts))
    texts = repartition_small_input(texts)
    tokens, id_dtype = _materialize_tokens(texts, tokenizer_path, separator_id)
    postings = map_batches(
        texts, lambda batch: _build_postings_batch(batch, bm25.value), _POSTING_SCHEMA
    )
    placements = _materialize_placements(postings, tokens, sequence_length, shard_bytes)
    release_finished_jobs(texts.sparkSession)
    placement = struct("start", "length", "sequence_id", "offset", "score")
    by_document = placements.groupBy("doc_id").agg(
        sort_array(collect_list(placement)).alias("places")
    )
    return map_batches(
        join_by_id(tokens, by_document),
        lambda batch: _cut(batch, id_dtype),
        PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, *, sequence_length: int = 1024, padding_id: int = 0
) -> DataFrame:
    """Return one row per :func:`pack_by_retrieval` sequence, with ``n_tokens``, ``doc_ids`` and padded ``ids``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(
        concatenated, 4 * sequence_length, lit(padding_id.to_bytes(4, "little"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            col("pieces.doc_id").alias("doc_ids"),
            padded.alias("ids"),
        )
    )


def _materialize_tokens(
    texts: DataFrame, tokenizer_path: str, separator_id: int
) -> tuple[DataFrame, str]:
    """Return each document's tokens and the id dtype: 16-bit if all ids fit, which halves their shuffle size."""
    spark = texts.sparkSession
    encoder = spark.sparkContext.broadcast(Encoder(tokenizer_path, check=False))

    def inspect_tokenizer(_: pa.RecordBatch) -> pa.RecordBatch:
        ids = separator_id, *encoder.value.library.get_vocab().values()
        fits_uint16 = all(0 <= token_id < 1 << 16 for token_id in ids)
        return pa.record_batch(
            {"suits": [encoder.value.keeps_words_apart()], "fits": [fits_uint16]}
        )

    # Run on an executor, since a process that builds a tokenizer never fully reclaims that memory.
    is_supported, fits_uint16 = map_batches(
        spark.range(0, 1, 1, 1), inspect_tokenizer, "suits BOOLEAN, fits BOOLEAN"
    ).first()
    if not is_supported:
        raise ValueError(
            f"the tokens of {tokenizer_path} reach across the ends of words"
        )
    id_dtype = "<u2" if fits_uint16 else "<u4"

    def tokenize(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = encoder.value.encode(batch["text"])
        offsets = ids.offsets.to_numpy().astype(np.int64)
        with_separators = np.insert(
            ids.values.to_numpy(), offsets[1:], separator_id
        ).astype(id_dtype)
        tokens = to_binary_array(with_separators, offsets + np.arange(len(offsets)))
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "doc_tokens": np.diff(offsets) + 1,
                "ids": tokens,
            }
        )

    return store(map_batches(texts, tokenize, _TOKEN_SCHEMA)), id_dtype


def _materialize_placements(
    postings: DataFrame, tokens: DataFrame, sequence_length: int, shard_bytes: int
) -> DataFrame:
    """Compute piece placements (without tokens), writing them as sequences close. Postings are then released."""
    spark = tokens.sparkSession
    folder = generate_temp_path(tokens.sparkSession, "places")
    with releasing_shuffles(spark), materialized(postings) as stored_postings:
        doc_ids, sizes, is_linked = _collect_sorted_by_id(
            stored_postings, "bytes", "is_linked"
        )
        plan = _Plan(
            _collect_sorted_by_id(tokens, "doc_tokens")[1], is_linked, sequence_length
        )
        with closing(
            ShardedIndex(stored_postings, doc_ids, sizes, shard_bytes)
        ) as index:
            for rankings in _searches(plan, index, sizes, shard_bytes):
                plan.fill(rankings)
                _write_placements(
                    plan, doc_ids, spark, folder, leaving=_PIECES_PER_WRITE
                )
    _write_placements(plan, doc_ids, spark, folder, leaving=0)
    placements = (
        spark.read.parquet(folder)
        if len(doc_ids)
        else spark.createDataFrame(plan.take_pieces(doc_ids))
    )
    return _assign_sequence_ids(
        placements, plan.closed_sequences, int(sizes.sum()) // shard_bytes + 1
    )


def _write_placements(
    plan: "_Plan", doc_ids: np.ndarray, spark: SparkSession, folder: str, leaving: int
) -> None:
    while plan.closed_pieces > leaving:
        spark.createDataFrame(plan.take_pieces(doc_ids)).write.parquet(
            folder, mode="append"
        )


def _collect_sorted_by_id(df: DataFrame, *columns: str) -> list[np.ndarray]:
    table = df.select("doc_id", *columns).toArrow().sort_by("doc_id")
    return [column.to_numpy() for column in table.columns]


def _assign_sequence_ids(
    placements: DataFrame, count: int, num_shards: int
) -> DataFrame:
    """Range-partition ``count`` sequences into even shards. An id encodes the shard and the index within it."""
    shard = f"(sequence * {num_shards} DIV {max(count, 1)})"
    shard_start = f"({shard} * {count} + {num_shards - 1}) DIV {num_shards}"
    sequence_id = expr(
        f"shiftleft({shard}, {_SEQUENCE_BITS}) + sequence - {shard_start}"
    )
    return placements.withColumn("sequence_id", sequence_id)


def _build_postings_batch(batch: pa.RecordBatch, bm25: Bm25) -> pa.RecordBatch:
    """Build each document's postings, keeping only terms that also occur in another document."""
    postings = bm25.postings(batch["text"])
    text_indices, terms, weights, _ = postings
    is_shared = bm25.holders[terms] > 1
    term_counts = np.bincount(text_indices[is_shared], minlength=len(batch))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "bytes": pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
            + _MIN_DOCUMENT_BYTES,
            "is_linked": term_counts > 0,
            "terms": to_binary_array(terms[is_shared], offsets_from_sizes(term_counts)),
            "weights": to_binary_array(
                weights[is_shared], offsets_from_sizes(term_counts)
            ),
            "lead": bm25.leads(postings, len(batch)),
        }
    )


@dataclass
class _Sequence:
    seed: int
    room: int
    places: list[int] = field(default_factory=list)
    scores: list[float] = field(default_factory=list)


class _Plan:
    """Assigns tokens to sequences. A document is ``unused`` until all of its tokens are placed.

    Sequences are numbered as they close, so each document's pieces stay in order.
    """

    def __init__(
        self, lengths: np.ndarray, is_linked: np.ndarray, sequence_length: int
    ):
        self.unused = np.ones(len(lengths), bool)
        self.tokens_left = int(lengths.sum())
        self.closed_sequences = 0
        self._lengths = lengths
        self._is_linked = is_linked
        self._sequence_length = sequence_length
        self._left = lengths.copy()
        self._fetched_at = np.zeros(len(lengths), np.float32)
        self._waiting: list[_Sequence] = []
        self._rests: deque[int] = deque()
        self._places = array("q")
        self._scores = array("d")
        self._sequences = array("q")
        self._first = self._room = 0

    @property
    def seeds(self) -> np.ndarray:
        return np.array([sequence.seed for sequence in self._waiting], np.int64)

    @property
    def closed_pieces(self) -> int:
        """Number of buffered pieces from closed sequences that :meth:`take_pieces` has not returned yet."""
        return len(self._scores)

    def open_sequences(self, max_open: int) -> None:
        """Keep up to ``max_open`` sequences open, seeded by remainders or else by the first unused documents."""
        while self.tokens_left and len(self._waiting) < max_open:
            if (
                self._room
                and self._room + self._sequence_length
                > _OPEN_FRACTION * self.tokens_left
            ):
                break
            seed = self._rests.popleft() if self._rests else self._first_unused()
            if self.unused[seed]:
                sequence = self._open(seed)
                self._add(sequence, seed, self._fetched_at[seed])
                if sequence.room:
                    self._waiting.append(sequence)

    def fill(self, rankings: list[Ranking]) -> None:
        """Fill each open sequence in turn from its seed's ranking. Sequences with free capacity stay open."""
        for sequence, ranking in zip(self._waiting, rankings, strict=True):
            self._fill(sequence, ranking)
        self._waiting = [sequence for sequence in self._waiting if sequence.room]

    def take_pieces(self, doc_ids: np.ndarray) -> pa.Table:
        """Remove and return the oldest buffered pieces, up to ``_PIECES_PER_WRITE`` of them."""
        count = min(self.closed_pieces, _PIECES_PER_WRITE)
        doc_index, start, length, offset = (
            np.array(self._places[: 4 * count]).reshape(-1, 4).T
        )
        pieces = {
            "doc_id": doc_ids[doc_index],
            "start": start,
            "length": length,
            "offset": offset,
        }
        pieces |= {
            "sequence": np.array(self._sequences[:count]),
            "score": np.array(self._scores[:count]),
        }
        del self._places[: 4 * count], self._sequences[:count], self._scores[:count]
        return pa.table(pieces)

    def _fill(self, sequence: _Sequence, ranking: Ranking) -> None:
        """Add unused neighbours in rank order. If the seed has none left, reseed with the first unused document."""
        is_unused = self.unused[ranking.documents]
        for doc_index, score in zip(
            ranking.documents[is_unused], ranking.scores[is_unused]
        ):
            if not score:
                return self._hand_over(sequence)
            self._add(sequence, doc_index, score)
            if not sequence.room:
                break

    def _hand_over(self, sequence: _Sequence) -> None:
        while sequence.room and self.tokens_left:
            next_seed = self._first_unused()
            self._add(sequence, next_seed, 0.0)
            sequence.seed = next_seed
            if self._is_linked[next_seed]:
                break

    def _open(self, seed: int) -> _Sequence:
        self._room += self._sequence_length
        return _Sequence(seed, self._sequence_length)

    def _add(self, sequence: _Sequence, doc_index: int, score: float) -> None:
        """Place what fits of a document, then emit full sequences of it while enough tokens remain for open ones."""
        self._fetched_at[doc_index] = score
        self._place(sequence, doc_index)
        while (
            min(self._left[doc_index], self.tokens_left - self._room)
            >= self._sequence_length
        ):
            self._place(self._open(doc_index), doc_index)
        if self._left[doc_index]:
            self._rests.append(doc_index)
        else:
            self.unused[doc_index] = False

    def _place(self, sequence: _Sequence, doc_index: int) -> None:
        remaining = int(self._left[doc_index])
        length = min(remaining, sequence.room)
        offset = self._sequence_length - sequence.room
        sequence.places += (
            doc_index,
            self._lengths[doc_index] - remaining,
            length,
            offset,
        )
        sequence.scores.append(self._fetched_at[doc_index])
        sequence.room -= length
        self._room -= length
        self._left[doc_index] -= length
        self.tokens_left -= length
        if not sequence.room or not self.tokens_left:
            self._places.extend(sequence.places)
            self._scores.extend(sequence.scores)
            self._sequences.extend([self.closed_sequences] * len(sequence.scores))
            self.closed_sequences += 1

    def _first_unused(self) -> int:
        while not self.unused[self._first]:
            self._first += 1
        return self._first


def _searches(
    plan: _Plan, index: ShardedIndex, sizes: np.ndarray, shard_bytes: int
) -> Iterator[list[Ranking]]:
    """Open sequences and yield the rankings to fill them with, until every token is placed.

    Once the unused documents fit in one shard, seeds query it one at a time on the driver, without Spark.
    """
    while sizes[plan.unused].sum() > shard_bytes:
        plan.open_sequences(SEEDS_PER_SEARCH)
        if plan.tokens_left:
            top_k = min(ANSWERS_PER_SEARCH // len(plan.seeds), plan.unused.sum())
            yield index.search(plan.seeds, plan.unused, top_k)
    if not plan.tokens_left:
        return
    local_index = index.gathered(np.union1d(plan.seeds, np.flatnonzero(plan.unused)))
    plan.open_sequences(1)
    while plan.tokens_left:
        yield local_index.search(
            plan.seeds, plan.unused, ANSWERS_PER_SEARCH // len(plan.seeds)
        )
        plan.open_sequences(1)


def _cut(batch: pa.RecordBatch, id_dtype: str) -> pa.RecordBatch:
    """Split each document's tokens into the pieces listed, in order, in its ``places`` column."""
    placements, (tokens, _) = batch["places"].flatten(), get_bytes_and_offsets(
        batch["ids"]
    )
    parent_indices = pc.list_parent_indices(batch["places"])
    start, length, sequence_id, offset, score = placements.flatten()
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(parent_indices),
            "start": start,
            "length": length,
            "doc_tokens": batch["doc_tokens"].take(parent_indices),
            "sequence_id": sequence_id,
            "offset": offset,
            "score": score,
            "ids": to_binary_array(
                tokens.view(id_dtype).astype("<u4"),
                offsets_from_sizes(length.to_numpy()),
            ),
        }
    )
