import gc
import math
import time
import tracemalloc
from collections import Counter, defaultdict
from itertools import pairwise
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from tokenizers.models import WordLevel

from spokehouse.llm import packing, query_batch, retrieval, tasks, tokenizing
from spokehouse.llm.arrays import offsets_from_sizes
from spokehouse.llm.bm25 import Bm25, InvertedIndex
from spokehouse.llm.jobs import PACKING_TOKENIZER
from spokehouse.llm.packing import pack_by_retrieval, assemble_sequences
from spokehouse.llm.tokenizing import resolve_tokenizer_path
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    generate_words,
    table,
    build_edge_case_rows,
)

TOPICS = "abcdefgh"
FIRST_ID = 987_654_321_000


def pack(docs_df, **options):
    return pack_by_retrieval(
        docs_df, resolve_tokenizer_path(PACKING_TOKENIZER), **options
    )


def collect_sorted_pieces(pieces_df):
    return sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )


def generate_topic_corpus(num_docs):
    return {
        n: " ".join(generate_words(n, 10 + n % 30, TOPICS[n % len(TOPICS)], 60))
        for n in range(num_docs)
    }


@pytest.fixture
def alike(spark, tmp_path):
    """Return an index of 3000 identical documents (one term with weight 1) and their indices."""
    doc_indices = np.arange(3000)
    columns = (
        "id AS doc_id",
        "600L AS bytes",
        "0 AS lead",
        "X'07000000' AS terms",
        "X'0000803F' AS weights",
    )
    spark.range(FIRST_ID, FIRST_ID + len(doc_indices), 1, 8).selectExpr(
        *columns
    ).write.parquet(f"{tmp_path}/all")
    stored_df = spark.read.parquet(f"{tmp_path}/all")
    return (
        retrieval.ShardedIndex(
            stored_df, FIRST_ID + doc_indices, np.full(len(doc_indices), 600), 60_000
        ),
        doc_indices,
    )


def test_packs_each_token_once_and_only_last_sequence_per_shard_is_short(spark):
    texts = generate_topic_corpus(300) | dict(
        enumerate(
            [*EDGE_CASE_TEXTS, "a <|endoftext|> b", " ".join(generate_words(1, 8000))],
            -50,
        )
    )
    pieces_df = pack(
        table(spark, build_edge_case_rows(texts)),
        sequence_length=128,
        shard_bytes=60_000,
    ).cache()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    expected = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in collect_sorted_pieces(pieces_df):
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert (piece.start, piece.length) == (len(by_document[piece.doc_id]), len(ids))
        assert piece.offset == len(by_sequence[piece.sequence_id])
        assert piece.doc_tokens == len(expected[piece.doc_id])
        by_document[piece.doc_id] += ids
        by_sequence[piece.sequence_id] += ids
    assert by_document == expected
    assert (
        1 < sum(sequence_id + 1 not in by_sequence for sequence_id in by_sequence) <= 5
    )
    assert all(
        len(ids) == 128
        for sequence_id, ids in by_sequence.items()
        if sequence_id + 1 in by_sequence
    )

    padded = assemble_sequences(pieces_df, sequence_length=128, padding_id=7).collect()
    assert {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in padded
    } == {
        sequence_id: ids + [7] * (128 - len(ids))
        for sequence_id, ids in by_sequence.items()
    }


def test_neighbours_share_topic_regardless_of_input_partitioning(spark):
    pieces, repartitioned_pieces = (
        collect_sorted_pieces(
            pack(table(spark, generate_topic_corpus(400).items(), num_partitions))
        )
        for num_partitions in (1, 5)
    )
    assert pieces == repartitioned_pieces
    topics = [piece.doc_id % len(TOPICS) for piece in pieces if piece.start == 0]
    assert np.mean([first == second for first, second in pairwise(topics)]) > 0.9


def test_seed_retrieves_most_similar_document_across_shards(spark):
    texts = {
        n: " ".join(
            generate_words(n % 100, 4, "twin") + generate_words(n, 20, "w", 400)
        )
        for n in range(200)
    }
    pieces = collect_sorted_pieces(
        pack(table(spark, texts.items()), sequence_length=512, shard_bytes=5000)
    )
    first_seed = next(piece for piece in pieces if piece.doc_id == 0)
    assert [
        piece.doc_id for piece in pieces if piece.sequence_id == first_seed.sequence_id
    ][:2] == [0, 100]


@pytest.mark.parametrize("answers", [64, 1 << 19])
def test_each_neighbour_is_top_scoring_unused_document_across_shards(
    spark, monkeypatch, answers
):
    texts = [generate_words(n, 5 + n % 25, "w", 300) for n in range(150)]
    doc_freqs = Counter(term for words in texts for term in set(words))
    mean_length = np.mean(list(map(len, texts)))

    def reference_bm25(seed, document):
        term_freqs = Counter(texts[document])
        length_norm = 1.2 * (0.25 + 0.75 * len(texts[document]) / mean_length)
        return sum(
            math.log((len(texts) + 1) / (doc_freqs[term] + 0.5))
            * term_freqs[term]
            * 2.2
            / (term_freqs[term] + length_norm)
            for term in set(texts[seed])
        )

    original_add, retrieved = packing._Plan._add, []

    def checked_add(plan, sequence, document, score):
        if sequence.places:
            best_score = max(
                reference_bm25(sequence.seed, candidate)
                for candidate in np.flatnonzero(plan.unused)
            )
            assert (score, reference_bm25(sequence.seed, document)) == pytest.approx(
                (best_score, best_score)
            )
            retrieved.append(document)
        original_add(plan, sequence, document, score)

    monkeypatch.setattr(packing._Plan, "_add", checked_add)
    monkeypatch.setattr(packing, "ANSWERS_PER_SEARCH", answers)
    docs_df = table(spark, enumerate(map(" ".join, texts)))
    pieces, repartitioned_pieces = (
        collect_sorted_pieces(
            pack(
                docs_df.repartition(num_partitions),
                sequence_length=128,
                shard_bytes=30_000,
            )
        )
        for num_partitions in (1, 4)
    )
    assert pieces == repartitioned_pieces
    assert len(set(retrieved)) > 130


@pytest.mark.parametrize("shard_bytes", [500, 6 << 20])
def test_long_seed_retrieves_neighbour_by_lowest_weight_term(spark, shard_bytes):
    high_weight_terms = [f"heavy{n}" for n in range(40)]
    texts = [
        " ".join([*high_weight_terms, *high_weight_terms, "light"]),
        " ".join(high_weight_terms),
        "unrelated",
        "light",
    ]
    pieces = collect_sorted_pieces(
        pack(table(spark, enumerate(texts)), shard_bytes=shard_bytes)
    )
    assert [piece.doc_id for piece in pieces] == [0, 1, 3, 2]
    assert pieces[2].score > 0


def test_searches_prune_used_documents_and_leave_nothing_cached(spark, monkeypatch):
    original_map_partitions = retrieval.map_partitions
    searched_dfs = []
    row_counts = []

    def spy_map_partitions(df, *args):
        searched_dfs.append(df)
        row_counts.append(df.count())
        return original_map_partitions(df, *args)

    monkeypatch.setattr(retrieval, "map_partitions", spy_map_partitions)
    pieces = collect_sorted_pieces(
        pack(
            table(spark, generate_topic_corpus(120).items()),
            sequence_length=128,
            shard_bytes=20_000,
        )
    )
    assert {piece.doc_id for piece in pieces} == set(range(120))
    assert row_counts[0] == 120 and row_counts[-1] < 60
    assert not any(df.storageLevel.useMemory for df in searched_dfs)


def test_search_distributes_documents_evenly_across_tasks(
    spark, tmp_path, monkeypatch, configure
):
    cores = spark.sparkContext.defaultParallelism
    docs_per_file = 20
    doc_ids = np.arange(3 * cores * docs_per_file)
    # Each document has a single term with weight 1.
    columns = (
        "id AS doc_id",
        "600L AS bytes",
        "0 AS lead",
        "X'07000000' AS terms",
        "X'0000803F' AS weights",
    )
    spark.range(0, len(doc_ids), 1, 3 * cores).selectExpr(*columns).write.parquet(
        f"{tmp_path}/stored"
    )
    # Force two splits per file; the smaller split contains no row group.
    file_bytes = min(path.stat().st_size for path in tmp_path.glob("stored/*.parquet"))
    configure("spark.sql.files.maxPartitionBytes", file_bytes * 2 // 3)
    original_map_partitions = retrieval.map_partitions
    partition_sizes = Counter()

    def spy_map_partitions(df, *args):
        partition_sizes.update(
            partition_id
            for partition_id, in df.selectExpr("spark_partition_id()").collect()
        )
        return original_map_partitions(df, *args)

    monkeypatch.setattr(retrieval, "map_partitions", spy_map_partitions)
    stored_df = spark.read.parquet(f"{tmp_path}/stored")
    index = retrieval.ShardedIndex(
        stored_df, doc_ids, np.full(len(doc_ids), 600), shard_bytes=6000
    )
    (ranking,) = index.search(doc_ids[:1], doc_ids > 0, depth=len(doc_ids) - 1)
    assert ranking.documents.tolist() == doc_ids[1:].tolist()
    assert list(partition_sizes.values()) == [3 * docs_per_file] * cores


def test_search_collects_only_top_k_results_regardless_of_task_count(
    spark, tmp_path, monkeypatch
):
    doc_ids = np.arange(2000)
    seeds = np.array([9, 3, 9, 0])
    depth = 200
    # Each document has a single term with weight 1.
    columns = (
        "id AS doc_id",
        "600L AS bytes",
        "0 AS lead",
        "X'07000000' AS terms",
        "X'0000803F' AS weights",
    )
    spark.range(0, len(doc_ids), 1, 8).selectExpr(*columns).write.parquet(
        f"{tmp_path}/stored"
    )
    stored_df = spark.read.parquet(f"{tmp_path}/stored")
    original_to_arrow = type(stored_df).toArrow
    collected = []

    def spy_to_arrow(df):
        collected.append(original_to_arrow(df))
        return collected[-1]

    monkeypatch.setattr(type(stored_df), "toArrow", spy_to_arrow)
    index = retrieval.ShardedIndex(
        stored_df, doc_ids, np.full(len(doc_ids), 600), shard_bytes=60_000
    )
    rankings = index.search(seeds, doc_ids > 9, depth)
    assert [ranking.documents.tolist() for ranking in rankings] == [
        list(range(10, 10 + depth))
    ] * len(seeds)
    assert sum(arrow_table.nbytes for arrow_table in collected) < 1.1 * 8 * depth * len(
        seeds
    )


def test_search_uses_small_query_plans_and_writes_no_shuffle_files(
    spark, alike, shuffled_bytes
):
    index, doc_indices = alike
    assert (
        shuffled_bytes(
            lambda: index.search(doc_indices[:500], doc_indices >= 500, depth=10)
        )
        == 0
    )
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = spark._jsparkSession.sharedState().statusStore()
    executions = status_store.executionsList().takeRight(2)
    lookup = executions.head()
    scoring = executions.last()
    assert status_store.planGraph(lookup.executionId()).allNodes().size() < 10
    assert "AdaptiveSparkPlan" not in scoring.physicalPlanDescription()


def test_completed_searches_do_not_leak_broadcasts(spark, alike, request):
    # Disable automatic GC so that an incidental collection cannot make the test pass.
    gc.disable()
    request.addfinalizer(gc.enable)
    index, doc_indices = alike
    block_manager = spark._jsc.sc().env().blockManager()
    block_id_cls = spark._jvm.org.apache.spark.storage.BlockId

    def get_next_broadcast_id():
        return spark.sparkContext.broadcast(None)._jbroadcast.id() + 1

    first_broadcast_id = get_next_broadcast_id()
    for seed in range(3):
        index.search(doc_indices[seed : seed + 1], doc_indices > seed, depth=1)
    block_ids = [
        block_id_cls.apply(f"broadcast_{broadcast_id}")
        for broadcast_id in range(first_broadcast_id, get_next_broadcast_id() - 1)
    ]
    for seed in range(3, 8):
        index.search(doc_indices[seed : seed + 1], doc_indices > seed, depth=1)
        # The JVM is notified of released Python references only once per second.
        time.sleep(0.4)
    deadline = time.monotonic() + 10
    while (
        num_retained := sum(
            block_manager.getStatus(block_id).isDefined() for block_id in block_ids
        )
    ) > len(block_ids) / 2:
        assert (
            time.monotonic() < deadline
        ), f"{num_retained} of {len(block_ids)} are still held"
        time.sleep(0.2)


def test_task_releases_unused_arrow_memory_after_last_batch(spark, monkeypatch):
    df, pool = Mock(sparkSession=spark), Mock()
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    tasks.map_batches(df, lambda batch: pool.release_unused.called, "released BOOLEAN")
    task_fn, _ = df.mapInArrow.call_args.args
    assert list(task_fn(iter(range(2)))) == [False, False]
    pool.release_unused.assert_called_once()


def test_tokenizer_and_query_batches_are_built_only_on_executors(spark, monkeypatch):
    # These patches affect only the driver; workers import their own copies of both modules.
    monkeypatch.setattr(tokenizing, "Tokenizer", None)
    monkeypatch.setattr(query_batch, "_inverted", None)
    pieces = pack(
        table(spark, generate_topic_corpus(30).items()), shard_bytes=15_000
    ).collect()
    assert {piece.doc_id for piece in pieces} == set(range(30))


def test_rejects_tokenizer_whose_tokens_cross_word_boundaries(spark, tmp_path):
    Tokenizer(WordLevel({"?": 0}, unk_token="?")).save(f"{tmp_path}/whole_texts.json")
    with pytest.raises(ValueError, match="reach across the ends of words"):
        pack_by_retrieval(table(spark, [(5, "a cat")]), f"{tmp_path}/whole_texts.json")


def test_completed_pieces_do_not_accumulate_on_driver(spark, monkeypatch):
    docs_df = table(spark, generate_topic_corpus(200).items())
    expected = collect_sorted_pieces(pack(docs_df, sequence_length=128))
    original_fill = packing._Plan.fill
    buffer_sizes = []

    def spy_fill(plan, rankings):
        buffer_sizes.append(len(plan._scores))
        original_fill(plan, rankings)

    monkeypatch.setattr(packing._Plan, "fill", spy_fill)
    monkeypatch.setattr(packing, "_PIECES_PER_WRITE", 50, raising=False)
    assert collect_sorted_pieces(pack(docs_df, sequence_length=128)) == expected
    assert len(expected) > 200 and max(buffer_sizes) <= 50


def test_preserves_separator_id_wider_than_16_bits(spark):
    (piece,) = pack(table(spark, [(5, "a cat")]), separator_id=70_000).collect()
    ids = (
        Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
        .encode("a cat", add_special_tokens=False)
        .ids
    )
    assert np.frombuffer(piece.ids, "<u4").tolist() == [*ids, 70_000]


def test_query_batch_construction_has_bounded_peak_memory():
    terms = np.tile(np.arange(1000, dtype=np.int32), 2048)
    offsets = np.arange(2049) * 1000
    tracemalloc.start()
    query_batch.QueryBatch(terms, offsets, np.zeros(2048, np.int32))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 5 * terms.nbytes


@pytest.mark.parametrize("leads", [1, 3, 300])
def test_query_batch_scores_all_terms_regardless_of_query_grouping(monkeypatch, leads):
    monkeypatch.setattr(query_batch, "_HITS_AT_ONCE", 50)
    rng = np.random.default_rng(leads)
    query_mask, doc_mask = (
        rng.random((num_rows, 9000)) < np.arange(1, 9001) ** -0.5
        for num_rows in (300, 40)
    )
    query_mask[7] = doc_mask[3] = False
    weights = (doc_mask * rng.uniform(1, 9, doc_mask.shape)).astype(np.float32)
    batch = query_batch.QueryBatch(
        query_mask.nonzero()[1],
        offsets_from_sizes(query_mask.sum(1)),
        np.arange(300) * leads // 300,
    )
    scores = batch.scores(
        doc_mask.nonzero()[1], weights[doc_mask], offsets_from_sizes(doc_mask.sum(1))
    )
    assert np.array_equal(scores, weights.astype(np.float64) @ query_mask.T)


def test_terms_shared_by_all_query_groups_skip_per_hit_scoring(monkeypatch):
    rng = np.random.default_rng(0)
    group_ids = np.arange(300) // 100
    # 50 terms shared by all groups, 50 specific to each group, and one unique to each query.
    shared_mask = rng.random((300, 50)) < 0.5
    group_mask = np.arange(150) // 50 == group_ids[:, None]
    query_mask = np.hstack([shared_mask, group_mask, np.eye(300, dtype=bool)])
    doc_mask = np.hstack([rng.random((40, 200)) < 0.5, np.eye(40, 300, dtype=bool)])
    weights = (doc_mask * rng.uniform(1, 9, doc_mask.shape)).astype(np.float32)
    batch = query_batch.QueryBatch(
        query_mask.nonzero()[1], offsets_from_sizes(query_mask.sum(1)), group_ids
    )
    monkeypatch.setattr(batch, "_add_hits", Mock(wraps=batch._add_hits))
    scores = batch.scores(
        doc_mask.nonzero()[1], weights[doc_mask], offsets_from_sizes(doc_mask.sum(1))
    )
    assert np.array_equal(scores, weights.astype(np.float64) @ query_mask.T)
    _, posting_lists, _, _ = batch._add_hits.call_args.args
    assert sorted(batch._askers(posting_lists)) == list(range(40))


def test_top_k_prunes_low_scores_early(monkeypatch):
    documents, depth = np.arange(4096), 1024
    top_k = retrieval._TopK(queries=100, depth=depth)
    monkeypatch.setattr(retrieval, "_keys", Mock(wraps=retrieval._keys))
    for block in documents.reshape(-1, 256):
        top_k.offer(block, np.outer(len(documents) - block, np.arange(1.0, 101)))
    assert all(
        np.array_equal(retrieval._decode_ranking(keys).documents, documents[:depth])
        for keys in top_k.keys()
    )
    assert (
        sum(len(call.args[0]) for call in retrieval._keys.call_args_list)
        <= 1.5 * depth * 100
    )


def test_top_k_breaks_ties_by_lowest_document_index_even_if_offered_last():
    top_k = retrieval._TopK(queries=2, depth=3)
    for documents in np.arange(40)[::-1].reshape(4, 10):
        top_k.offer(documents, np.tile([0.1, 0.0], (10, 1)))
    assert [
        retrieval._decode_ranking(keys).documents.tolist() for keys in top_k.keys()
    ] == [[0, 1, 2]] * 2


def test_packs_documents_with_no_shared_terms_across_shards(spark):
    texts = {n: f"only{n}" if n % 2 else None for n in range(12)}
    pieces = collect_sorted_pieces(pack(table(spark, texts.items()), shard_bytes=2000))
    assert [(piece.doc_id, piece.score) for piece in pieces] == [
        (n, 0.0) for n in texts
    ]


def test_long_document_leaves_tokens_to_fill_pending_sequences(spark):
    texts = {n: f"cat dog{n}" for n in range(6)} | {6: "cat " * 5000}
    pieces = collect_sorted_pieces(
        pack(table(spark, texts.items()), sequence_length=64, shard_bytes=10_000)
    )
    tokens_per_doc = Counter()
    tokens_per_sequence = Counter()
    for piece in pieces:
        assert (piece.start, piece.offset) == (
            tokens_per_doc[piece.doc_id],
            tokens_per_sequence[piece.sequence_id],
        )
        tokens_per_doc[piece.doc_id] += piece.length
        tokens_per_sequence[piece.sequence_id] += piece.length
    assert tokens_per_doc.keys() == texts.keys()
    assert tokens_per_doc == {piece.doc_id: piece.doc_tokens for piece in pieces}
    assert set(list(tokens_per_sequence.values())[:-1]) == {64}


def test_large_duplicate_group_is_distributed_across_shards_in_id_order(spark):
    pieces = collect_sorted_pieces(
        pack(table(spark, enumerate(["the same text"] * 3000)), shard_bytes=100_000)
    )
    pieces_per_shard = Counter(piece.sequence_id >> 32 for piece in pieces)
    assert max(pieces_per_shard.values()) < 600
    assert all(
        a.doc_id <= b.doc_id
        for a, b in pairwise(pieces)
        if a.sequence_id == b.sequence_id
    )


def test_shard_scores_use_global_corpus_statistics(spark):
    texts = [
        "cat dog dog",
        "Dog, bird!",
        "cat cat cat fish eel",
        "eel",
        "dog",
        "owl dog",
    ]
    tokenized_docs = [
        text.lower().replace(",", "").replace("!", "").split() for text in texts
    ]
    mean_length = np.mean(list(map(len, tokenized_docs)))

    def bm25_weight(term, words):
        doc_freq = sum(term in doc for doc in tokenized_docs)
        term_freq = words.count(term)
        idf = math.log(1 + (len(tokenized_docs) - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * term_freq
            * 2.2
            / (term_freq + 1.2 * (0.25 + 0.75 * len(words) / mean_length))
        )

    index = InvertedIndex(
        Bm25.of(table(spark, enumerate(texts))).postings(pa.array(texts[:4])), 4
    )
    assert index.scores(0) == pytest.approx(
        [
            bm25_weight("cat", doc) + bm25_weight("dog", doc)
            for doc in tokenized_docs[:4]
        ]
    )


def test_empty_input_yields_no_pieces_and_null_text_yields_only_separator(spark):
    assert pack(table(spark, [])).collect() == []
    assert pack(table(spark, [(5, None)])).collect() == [
        (5, 0, 1, 1, 0, 0, 0.0, bytes(4))
    ]
