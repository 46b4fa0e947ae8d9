import pytest
from pyspark.sql.functions import lit

from spokehouse.llm.fingerprints import (
    fingerprint,
    estimate_similarity,
    extract_lz78_phrases,
)
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_words, table


def test_lz78_extracts_shortest_unseen_phrases():
    assert extract_lz78_phrases("abababaab") == {"a", "b", "ab", "aba"}
    assert extract_lz78_phrases("") == set()


def test_similarity_approximates_jaccard_of_lz78_phrases(spark):
    text, other_text = (
        " ".join(generate_words(prefix, 3000, prefix)) for prefix in "ab"
    )
    spliced_text = text[:10_000] + other_text[:10_000]
    pairs = [
        (text, text),
        (text, spliced_text),
        (text, other_text),
        (text, "漢字"),
        ("abc", "abd"),
    ]
    result_df = spark.createDataFrame(pairs, "a STRING, b STRING").select(
        estimate_similarity(*map(fingerprint, "ab"))
    )
    exact_jaccard = [
        len(extract_lz78_phrases(a) & extract_lz78_phrases(b))
        / len(extract_lz78_phrases(a) | extract_lz78_phrases(b))
        for a, b in pairs
    ]
    estimates = [row[0] for row in result_df.collect()]
    assert estimates == pytest.approx(exact_jaccard, abs=0.08)
    assert 1 == estimates[0] > estimates[1] > estimates[2] > estimates[3] == 0


def test_fingerprint_is_deterministic_and_covers_full_text(spark):
    prefix = " ".join(generate_words(1, 50_000))
    texts = [
        *EDGE_CASE_TEXTS,
        prefix,
        prefix + " ".join(generate_words(2, 10_000, "z")),
    ]
    docs_df = table(spark, [*enumerate(texts), *enumerate(texts), (None, "one")])
    distinct_pairs = {
        (text, tuple(signature))
        for text, signature in docs_df.select("text", fingerprint("text")).collect()
    }
    fingerprints = dict(distinct_pairs)
    assert len(distinct_pairs) == len(texts)
    assert fingerprints[None] == fingerprints[""] == (0,) * 256
    assert fingerprints[texts[-1]] != fingerprints[texts[-2]]


def test_similarity_is_one_for_empty_texts_and_null_for_null_fingerprint(spark):
    empty_fp = fingerprint(lit(""))
    nonempty_fp = fingerprint(lit("some"))
    null_fp = lit(None).cast("array<smallint>")
    result_df = spark.range(1).select(
        estimate_similarity(empty_fp, empty_fp),
        estimate_similarity(empty_fp, nonempty_fp),
        estimate_similarity(nonempty_fp, null_fp),
    )
    assert result_df.first() == (1.0, 0.0, None)
    assert table(spark, []).select(fingerprint("text")).collect() == []
