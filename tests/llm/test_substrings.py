import random

import pytest

from spokehouse.llm.substrings import (
    DIFFERENCE_COVERS,
    drop_repeated_passages,
    find_repeated_passages,
)
from tests.llm.made_up import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_words,
    table,
    build_edge_case_rows,
    split_words,
)


def reference_substring_dedup(texts, window):
    seen, results = set(), []
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed_positions = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        results.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                sorted(removed_positions),
                remaining_words,
            )
        )
        seen.update(ngrams)
    return results


def described(row):
    removed_positions = [i for span in row.spans for i in range(span.start, span.end)]
    return (
        row.doc_id,
        row.n_words,
        row.n_removed,
        removed_positions,
        split_words(row.kept_text),
    )


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_cover_generates_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_finds_min_length_repeats_at_every_offset_and_ignores_shorter_ones(spark):
    long_text = generate_words(1, 20_000)
    common_passage = generate_words(2, 70)
    texts = [
        long_text,
        apply_random_edits(long_text, 3, 200),
        ["la"] * 200,
        ["la"] * 50,
        generate_words(4, 60) * 3,
    ]
    texts += [generate_words(seed + 10, seed) + common_passage for seed in range(60)]
    for shift in range(64):
        for length in (49, 50):
            passage = generate_words(f"{shift} {length}", length)
            texts += [
                generate_words(f"a{shift}", shift % 5) + passage,
                generate_words(f"b{shift} {length}", shift) + passage,
            ]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    texts = dict(zip(random.Random(0).sample(range(-900, 900), len(texts)), texts))
    actual = find_repeated_passages(table(spark, build_edge_case_rows(texts))).collect()
    assert sorted(map(described, actual)) == reference_substring_dedup(texts, 50)


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 5000), (12, 2)])
def test_overlapping_repeats_from_many_sources_are_matched_against_original_text(
    spark, window, vocabulary
):
    texts = {
        seed: " ".join(generate_words(seed, 5 + seed % 70, vocabulary=vocabulary))
        for seed in range(120)
    }
    actual = find_repeated_passages(
        table(spark, texts.items()), window=window
    ).collect()
    assert sorted(map(described, actual)) == reference_substring_dedup(texts, window)


def test_dedup_preserves_other_columns_and_whitespace_and_drops_emptied_documents(
    spark,
):
    rows = enumerate(
        [" a b\tc\n", "x\n\na  b c y\tz", "a b c", "A b c", "é a b c\n", None], 1
    )
    deduped_df = drop_repeated_passages(table(spark, rows), window=3)
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    expected = [(1, " a b\tc\n"), (2, "x\n\ny\tz"), (4, "A b c"), (5, "é "), (6, "")]
    assert sorted(deduped_df.collect()) == [
        (*row, *CONFLICTING_COLUMN_NAMES) for row in expected
    ]


def test_empty_input_returns_no_passages(spark):
    assert find_repeated_passages(table(spark, [])).collect() == []
