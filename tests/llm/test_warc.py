import base64
import gzip
import hashlib
import random
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, spark_partition_id, when

from spokehouse.llm.warc import (
    MAX_GAP_BYTES,
    MAX_READ_BYTES,
    coalesce_ranges,
    index_archive,
    write_archive,
)
from tests.llm.made_up import EDGE_CASE_TEXTS, table, build_edge_case_rows

# Synthetic page and URL that attempt to inject WARC record headers.
FORGED_PAGE = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n"
FORGED_URL = "http://example.org/é\r\nWARC-Type: revisit"


def pages(spark, rows):
    url = when(col("page_id") == 1, FORGED_URL).when(
        col("page_id") > 1, "http://example.org/"
    )
    return (
        table(spark, rows)
        .withColumnsRenamed({"doc_id": "page_id", "text": "html"})
        .withColumn("url", url)
    )


def test_round_trip_deduplicates_payloads_with_revisit_records(spark, tmp_path):
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, FORGED_PAGE, "long " * 500_000, *["hot"] * 300], -2
        )
    )
    archive = write_archive(
        pages(spark, build_edge_case_rows(texts)), f"{tmp_path}/a b"
    )
    records = archive.read().collect()
    latest_ids = {text or "": page_id for page_id, text in texts.items()}
    assert sorted(record.page_id for record in records) == sorted(texts)
    for record in records:
        html = texts[record.page_id] or ""
        assert record.payload_bytes == len(html.encode())
        assert (
            record.payload_digest
            == base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        )
        is_latest = latest_ids[html] == record.page_id
        expected = (
            ("response", None, html.encode())
            if is_latest
            else ("revisit", latest_ids[html], None)
        )
        assert (record.record_type, record.refers_to, record.payload) == expected
    urls = {record.page_id: record.url for record in records}
    assert (urls[0], urls[1]) == (
        "about:blank",
        "http://example.org/%C3%A9%0D%0AWARC-Type:%20revisit",
    )
    assert archive.index().filter("page_id = 1").first().url == FORGED_URL


def test_index_locates_standard_records_and_read_parses_only_filter_matches(
    spark, tmp_path
):
    rows = [(2, "ab"), (3, "ab"), (4, "<p>three</p>"), (5, "<p>three</p>")]
    captured_at = datetime(2026, 1, 2, tzinfo=UTC)
    archive = write_archive(
        pages(spark, rows), str(tmp_path), min_revisit_bytes=3, captured_at=captured_at
    )
    index = {row.page_id: row for row in archive.index().collect()}
    assert [index[n].record_type for n in (2, 3, 4, 5)] == [
        "response",
        "response",
        "revisit",
        "response",
    ]
    warc_path = tmp_path / "files" / index[5].file
    data = bytearray(warc_path.read_bytes())
    assert gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
    header, block = gzip.decompress(data[index[5].offset :][: index[5].length]).split(
        b"\r\n\r\n", 1
    )
    assert b"WARC-Date: 2026-01-02T00:00:00Z" in header.splitlines()
    assert b"Content-Length: %d" % (len(block) - 4) in header.splitlines()
    assert block.endswith(b"\r\n\r\n<p>three</p>\r\n\r\n")

    # Deliberately corrupt one record.
    data[index[5].offset + 40] ^= 0xFF
    warc_path.write_bytes(data)
    assert sorted(row.page_id for row in archive.read("page_id <> 5").collect()) == [
        2,
        3,
        4,
    ]
    with pytest.raises(PythonException):
        archive.read("page_id = 5").collect()


def test_revisits_resolve_payload_when_response_is_filtered_out(spark, tmp_path):
    rows = [
        (0, None),
        (1, ""),
        (2, "alone"),
        *((page_id, "hot") for page_id in range(3, 200)),
    ]
    archive = write_archive(pages(spark, rows), str(tmp_path))
    resolved = (
        archive.read_resolved("page_id NOT IN (1, 199)")
        .select("page_id", "payload")
        .collect()
    )
    assert sorted(resolved) == [
        (n, (html or "").encode()) for n, html in rows if n not in (1, 199)
    ]


def test_rebuilt_index_matches_writer_index(spark, tmp_path):
    archive = write_archive(
        pages(spark, enumerate([*EDGE_CASE_TEXTS, FORGED_PAGE])), str(tmp_path)
    )
    rebuilt_df = (
        index_archive(spark, f"{tmp_path}/files", f"{tmp_path}/again")
        .index()
        .filter("page_id >= 0")
    )
    assert sorted(rebuilt_df.drop("url").collect()) == sorted(
        archive.index().drop("url").collect()
    )
    assert sorted(row[:2] for row in rebuilt_df.collect()) == sorted(
        row[:2] for row in archive.read().collect()
    )


def make_warc_record(record_type, block, *headers):
    """Build a synthetic WARC 1.0 record with third-party header formatting."""
    lines = [
        "WARC/1.0",
        f"warc-type:{record_type}",
        "WARC-Record-ID: <urn:uuid:0>",
        *headers,
    ]
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}\r\n\r\n"]).encode()
        + block
        + b"\r\n\r\n"
    )


def test_indexes_third_party_files_in_place(spark, tmp_path):
    image = random.Random(0).randbytes(300_000)
    digest = f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(image).digest()).decode()}"
    content_type = "Content-Type: application/http; msgtype=response"
    http_headers = b"HTTP/1.0 200 OK\nServer: \xe9\n\n"
    files = {
        "first.warc.gz": [
            make_warc_record("warcinfo", b"software: none"),
            make_warc_record(
                "response",
                http_headers + image,
                "WARC-Target-URI: <a:1>",
                content_type,
                digest,
            ),
            make_warc_record("resource", b"plain\n\ntext", "WARC-Target-URI: a:2"),
        ],
        "day=2/se cond.warc.gz": [
            make_warc_record(
                "revisit", http_headers, "WARC-Target-URI: a:3", content_type, digest
            ),
            make_warc_record(
                "revisit",
                b"",
                "WARC-Target-URI: a:4",
                f"WARC-Payload-Digest: sha1:{'A' * 32}",
            ),
        ],
        "empty.warc.gz": [],
        "notes.txt.gz": [b"no archive"],
    }
    crawl_dir = tmp_path / "a crawl"
    (crawl_dir / "day=2").mkdir(parents=True)
    for name, records in files.items():
        (crawl_dir / name).write_bytes(b"".join(map(gzip.compress, records)))
    archive = index_archive(spark, str(crawl_dir), f"{tmp_path}/indexed")
    assert archive.index().count() == 5
    payloads = {"a:1": image, "a:2": b"plain\n\ntext", "a:3": None, "a:4": None}
    for read, expected in (
        (archive.read, payloads),
        (archive.read_resolved, {**payloads, "a:3": image}),
    ):
        assert sorted(read("url IS NOT NULL").select("url", "payload").collect()) == [
            *expected.items()
        ]


@pytest.mark.parametrize(
    "content",
    [
        pytest.param(
            gzip.compress(make_warc_record("resource", b"x"))[:-5], id="cut off"
        ),
        pytest.param(
            gzip.compress(2 * make_warc_record("resource", b"x")),
            id="compressed as a whole",
        ),
        pytest.param(
            gzip.compress(
                make_warc_record(
                    "resource", b"x", f"WARC-Payload-Digest: sha1:{'A' * 32}"
                )
            ),
            id="altered",
        ),
    ],
)
def test_corrupt_file_raises_error_with_filename(spark, tmp_path, content):
    (tmp_path / "bad.warc.gz").write_bytes(content)
    with pytest.raises(PythonException, match="bad.warc.gz is damaged"):
        index_archive(spark, str(tmp_path), f"{tmp_path}/indexed")


def test_small_index_still_distributes_files_across_partitions(spark, tmp_path):
    for i in range(40):
        (tmp_path / f"{i}.warc.gz").write_bytes(
            gzip.compress(make_warc_record("resource", b"x"))
        )
    records_df = index_archive(spark, str(tmp_path), f"{tmp_path}/indexed").read()
    assert len(set(records_df.select(spark_partition_id()).collect())) > 4


def test_coalesce_ranges_respects_gap_and_read_size_limits():
    near_offset = 20 + MAX_GAP_BYTES
    far_offset = 31 + 2 * MAX_GAP_BYTES
    ranges = [
        (0, 10),
        (10, 10),
        (near_offset, 10),
        (far_offset, 10),
        (far_offset + 10, MAX_READ_BYTES),
    ]
    assert list(coalesce_ranges(ranges)) == [ranges[:3], [ranges[3]], [ranges[4]]]


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert write_archive(pages(spark, []), str(tmp_path)).read().collect() == []
    assert (
        index_archive(spark, str(tmp_path), f"{tmp_path}/indexed")
        .read_resolved()
        .collect()
        == []
    )
