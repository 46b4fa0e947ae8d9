import zlib
from collections import defaultdict
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from spokehouse.llm import jobs, statements
from spokehouse.llm.tokenizing import resolve_tokenizer_path
from tests.llm.made_up import apply_random_edits, generate_words


@pytest.fixture(scope="module")
def texts(supplied_dir):
    documents = pq.read_table(f"{supplied_dir}/documents.parquet").to_pylist()
    return {document["doc_id"]: document["text"] for document in documents}


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            jobs.group_near_duplicates, statements.NEAR_DUPLICATE_CLASSES_SQL, id="near"
        ),
        pytest.param(
            jobs.group_exact_duplicates,
            statements.EXACT_DUPLICATE_GROUPS_SQL,
            id="exact",
        ),
        pytest.param(
            jobs.measure_repeated_passages,
            statements.REPEATED_PASSAGES_SQL,
            id="passages",
        ),
        pytest.param(jobs.archive_pages, statements.ARCHIVED_RECORDS_SQL, id="archive"),
    ],
)
def test_job_output_matches_reference_sql(spark, supplied_dir, job, sql):
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.read_parquet(f"{supplied_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(sql)
        result_df = job(spark, supplied_dir)
        assert result_df.columns == expected.columns
        assert sorted(result_df.collect()) == sorted(expected.fetchall())


def test_near_duplicates_include_edge_counts(spark, tmp_path):
    words = generate_words(1, 200)
    texts = map(
        " ".join,
        [words, words, apply_random_edits(words, 1, 1), generate_words(2, 200), []],
    )
    rows = [
        (doc_id, text, "en", "test", len(text)) for doc_id, text in enumerate(texts)
    ]
    schema = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    actual = jobs.group_near_duplicates(spark, str(tmp_path)).collect()
    assert {row.doc_id: row.n_links for row in actual} == {0: 2, 1: 2, 2: 2, 3: 0, 4: 0}


def test_token_digests_match_reference_tokenizer(spark, supplied_dir, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.WORD_TOKENIZER))
    expected = []
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        outputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(output.encode()).hexdigest() for output in outputs),
            )
        )
    assert sorted(jobs.tokenize_documents(spark, supplied_dir).collect()) == sorted(
        expected
    )


def test_balanced_shards_contain_all_documents_and_have_similar_sizes(
    spark, supplied_dir, texts
):
    rows = jobs.balance_shards(spark, supplied_dir).collect()
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    shards = defaultdict(dict)
    for row in rows:
        shards[row.shard][row.slot] = row.size
    sizes = [
        sum(shards[shard][slot] for slot in range(len(shards[shard])))
        for shard in range(24)
    ]
    assert sum(sizes) == sum(row.size for row in rows)
    assert max(sizes) < 1.03 * min(sizes)


def test_packed_pieces_have_correct_checksums_and_minimal_padding(
    spark, supplied_dir, texts
):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.PACKING_TOKENIZER))
    ids_by_doc = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }
    pieces = jobs.pack_documents(spark, supplied_dir).collect()
    for piece in pieces:
        piece_ids = ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        assert piece.ids_crc32 == zlib.crc32(
            b"".join(token_id.to_bytes(4, "little") for token_id in piece_ids)
        )
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert 1024 * len({piece.sequence_id for piece in pieces}) < 1.002 * total_tokens
