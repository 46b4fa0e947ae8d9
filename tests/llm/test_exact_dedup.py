from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import length, xxhash64

from spokehouse.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.made_up import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    table,
    build_edge_case_rows,
)


def reference_exact_dedup(texts, select_keep_id):
    ids_by_text = defaultdict(list)
    for doc_id, text in texts.items():
        ids_by_text[text or ""].append(doc_id)
    groups = [
        (ids, select_keep_id(ids), sha256(text.encode()).hexdigest())
        for text, ids in ids_by_text.items()
    ]
    return sorted(
        (doc_id, keep_id, len(ids), doc_id == keep_id, digest)
        for ids, keep_id, digest in groups
        for doc_id in ids
    )


@pytest.mark.parametrize(
    ("keep", "best", "digest", "partitions"),
    [
        ("largest", max, xxhash64, "20"),
        ("smallest", min, lambda text: -length(text) % 3, "8"),
    ],
    ids=["two levels", "colliding digests"],
)
def test_groups_documents_with_identical_text(
    spark, configure, keep, best, digest, partitions
):
    configure("spark.sql.shuffle.partitions", partitions)
    long_texts = ["long " * 50_000 + suffix for suffix in "aab"]
    duplicate_pairs = [f"text {n // 2} " * 50 for n in range(4000)]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS[::2],
                *long_texts,
                *duplicate_pairs,
                *["hot"] * 2000,
            ],
            -100,
        )
    )
    result_df = find_exact_duplicates(
        table(spark, build_edge_case_rows(texts)), keep=keep, digest=digest
    )
    assert sorted(result_df.collect()) == reference_exact_dedup(texts, best)


def test_drop_exact_duplicates_preserves_all_columns(spark):
    deduped_df = drop_exact_duplicates(
        table(spark, [(1, None), (2, ""), (3, "a"), (4, "a"), (5, "a ")])
    )
    assert sorted(deduped_df.collect()) == [
        (*row, *CONFLICTING_COLUMN_NAMES) for row in [(1, None), (3, "a"), (5, "a ")]
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(table(spark, [])).collect() == []
