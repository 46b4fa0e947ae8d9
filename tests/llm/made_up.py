"""Synthetic texts and document DataFrames for the tests."""

import random
import re

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "size",
    "digest",
    "salt",
    "label",
    "shard",
    "spans",
    "result",
    "count",
    "a.b",
    "x y",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "no\u00a0break and\u2003em space É é",
    "emoji 👩\u200d👩\u200d👧 漢字かな ΣΑΣ İı ǅ e\u0301 \x00\x1f\x85",
    "x" * 5000,
    "x" * 4999 + "y",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(seed, length, prefix="w", vocabulary=100_000):
    rng = random.Random(seed)
    return [f"{prefix}{rng.randrange(vocabulary)}" for _ in range(length)]


def apply_random_edits(words, seed, num_edits):
    rng, words = random.Random(seed), list(words)
    for edit_index in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}.{edit_index}"
    return words


def table(spark, rows, num_partitions=3):
    """Create a documents DataFrame from (ID, text) pairs, adding columns with conflicting names."""
    rows = [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows]
    schema = ", ".join(
        [
            "doc_id BIGINT, text STRING",
            *(f"`{name}` STRING" for name in CONFLICTING_COLUMN_NAMES),
        ]
    )
    return spark.createDataFrame(rows, schema).repartition(num_partitions).cache()


def build_edge_case_rows(texts):
    """Return (ID, text) rows plus an exact duplicate, a duplicate ID with empty text, and a null ID."""
    doc_id, text = next(row for row in texts.items() if row[1])
    return [*texts.items(), (doc_id, text), (doc_id, ""), (None, text)]
