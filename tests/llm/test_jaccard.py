import random
import string
from collections import Counter
from fractions import Fraction
from itertools import accumulate, chain, combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokehouse.llm import jaccard
from spokehouse.llm.components import EDGE_SCHEMA, find_connected_components
from spokehouse.llm.set_trie import SetTrie, TokenSet
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_words,
    table,
    build_edge_case_rows,
    split_words,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def components(nodes, edges):
    labels = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def reference_jaccard_clusters(texts, shingle_size, threshold_pct):
    shingles = {}
    for doc_id, text in texts.items():
        words = [word.translate(ASCII_LOWERCASE_TABLE) for word in split_words(text)]
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
        shingles[doc_id] = {tuple(words[i : i + shingle_size]) for i in starts}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    ]
    labels = components(shingles, edges)
    degrees = Counter(chain.from_iterable(edges))
    return sorted(
        (doc_id, len(shingles[doc_id]), labels[doc_id], degrees[doc_id])
        for doc_id in shingles
    )


def generate_mixed_corpus():
    base = generate_words(1, 150)
    passage = generate_words(2, 80)
    long_text = generate_words(3, 30_000)
    edit_chain = list(
        accumulate(
            range(12),
            lambda words, seed: apply_random_edits(words, seed, 2),
            initial=generate_words(4, 100),
        )
    )
    texts = [
        *(apply_random_edits(base, seed, seed % 9) for seed in range(120)),
        *(passage + generate_words(seed + 10, 4 + seed) for seed in range(40)),
        *edit_chain,
        long_text,
        apply_random_edits(long_text, 5, 300),
        # Pairs sharing 30 and 29 of 40 shingles: exactly at the threshold and just below it.
        *(generate_words(6, 44)[:length] for length in (44, 34)),
        *(generate_words(7, 44)[:length] for length in (44, 33)),
    ]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    return dict(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))


def test_clusters_and_edge_counts_match_brute_force_with_small_tries(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "SETS_PER_TRIE", 5)
    monkeypatch.setattr(jaccard, "PROBES_PER_TRIE", 3)
    texts = generate_mixed_corpus()
    result_df = jaccard.find_near_duplicates(
        table(spark, build_edge_case_rows(texts)), count_links=True
    )
    assert sorted(result_df.collect()) == reference_jaccard_clusters(texts, 5, 75)


def test_dedup_keeps_one_full_row_per_cluster_on_dense_corpus_with_custom_params(spark):
    texts = {
        seed: " ".join(generate_words(seed, 3 + seed % 9, vocabulary=7))
        for seed in range(300)
    }
    docs_df = table(spark, texts.items())
    deduped_df = jaccard.drop_near_duplicates(docs_df, shingle_words=2, threshold=0.4)
    canonical_ids = {
        doc_id
        for doc_id, _, label, _ in reference_jaccard_clusters(texts, 2, 40)
        if doc_id == label
    }
    assert 50 < len(canonical_ids) < 280
    assert deduped_df.dtypes == docs_df.dtypes
    assert sorted(deduped_df.collect()) == sorted(
        row for row in docs_df.collect() if row.doc_id in canonical_ids
    )


def test_texts_with_common_passages_share_tries_without_missing_edges(
    spark, monkeypatch
):
    rng = random.Random(0)
    passages = [generate_words(seed, 10 + 3 * seed) for seed in range(16)]
    texts = {doc_id: " ".join(chain(*rng.sample(passages, 4))) for doc_id in range(500)}
    original_by_home = jaccard._by_home
    original_by_host = jaccard._by_host
    probe_counts = []

    def spy_by_host(sets_df, probes_df):
        probe_counts.append(probes_df.count())
        return original_by_host(sets_df, probes_df)

    # Disable the first pass so that every edge has to be found by a probe.
    monkeypatch.setattr(
        jaccard, "_by_home", lambda sets_df: original_by_home(sets_df.limit(0))
    )
    monkeypatch.setattr(jaccard, "_by_host", spy_by_host)
    actual = sorted(jaccard.find_near_duplicates(table(spark, texts.items())).collect())
    assert actual == [row[:3] for row in reference_jaccard_clusters(texts, 5, 75)]
    assert 100 < len({row.component_id for row in actual}) < 470
    assert probe_counts[0] < 15 * len(texts)


def test_empty_input_returns_no_clusters(spark):
    assert jaccard.find_near_duplicates(table(spark, [])).collect() == []


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard.find_near_duplicates(table(spark, []), threshold=0)


def test_finds_path_and_star_components_across_small_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    nodes = random.Random(1).sample(range(60), 60)
    edges = [*zip(nodes, nodes[1:]), *((200, leaf) for leaf in range(100, 130))]
    result_df = find_connected_components(
        spark.createDataFrame([sorted(edge)[::-1] for edge in edges], EDGE_SCHEMA)
    )
    expected = {
        **dict.fromkeys(range(1, 60), 0),
        **dict.fromkeys([*range(101, 130), 200], 100),
    }
    assert sorted(result_df.collect()) == sorted(expected.items())


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 7), min_size=1), st.integers(0, 3)),
        max_size=14,
    ),
    st.sampled_from([Fraction(1, 2), Fraction(3, 4), Fraction(1)]),
)
def test_trie_never_prunes_similar_sets(samples, threshold):
    def total_weight(tokens):
        return sum(1 + token % 3 for token in tokens)

    trie = SetTrie(threshold)
    sizes = [total_weight(tokens) + unique_weight for tokens, unique_weight in samples]
    for label, (tokens, _) in enumerate(samples):
        tokens = sorted(tokens)
        token_set = TokenSet(
            label,
            sizes[label],
            tokens,
            [total_weight(tokens[i:]) for i in range(len(tokens))],
        )
        trie.join_similar(token_set)
        trie.add(token_set)
    overlaps = {
        (a, b): total_weight(samples[a][0] & samples[b][0])
        for a, b in combinations(range(len(samples)), 2)
    }
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if overlap >= threshold * (sizes[a] + sizes[b] - overlap)
    ]
    expected = components(range(len(samples)), edges)
    assert dict(trie.links()) == {
        label: root for label, root in expected.items() if label != root
    }
