"""Write, index and read WARC 1.1 archives.

Each record is a separate gzip member, and the task that writes it records its file, offset, length,
URL and digest in an index. Reads filter the index with Spark, sort the matches by offset, and fetch
adjacent records with a single range read. Only externally written files are scanned, once, to index them.

Each task attempt writes its own files, and only successful attempts are committed to the index, so a
lost executor leaves at most some orphan files. The folder must be on a file system that PyArrow
supports, such as a shared mount, HDFS or S3.
"""

import string
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import quote
from uuid import UUID, uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from spokehouse.llm.corpus import to_documents
from spokehouse.llm.tasks import iter_rows, map_partitions, salted_join, store
from spokehouse.llm.warc_records import (
    BLANK_LINE,
    GZIP_WBITS,
    compute_digest,
    iter_gzip_members,
    head,
    parse_record,
)
from spokehouse.operators.tuning import task_count
from spokehouse.sources.folders import HadoopFolder

FILE_BYTES = 1 << 30
# Reads are partitioned by file chunk. Within a chunk, only large gaps between records are skipped.
CHUNK_BYTES = 8 << 20
MAX_GAP_BYTES = 32 << 10
MAX_READ_BYTES = 1 << 20

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DEFAULT_URL = "about:blank"

_METADATA_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "payload_digest": pa.string(),
    "payload_bytes": pa.int64(),
}
_INDEX_SCHEMA = pa.schema(
    {
        **_METADATA_FIELDS,
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema({**_METADATA_FIELDS, "payload": pa.binary()})
_HTML_CONTENT_TYPE = "text/html; charset=utf-8"
_ENTRIES_PER_BATCH = 10_000


@dataclass(frozen=True)
class Archive:
    """An indexed WARC archive. The index is in ``folder``, as are the files unless ``files_folder`` is set."""

    spark: SparkSession
    folder: str
    files_folder: str | None = None

    def index(self) -> DataFrame:
        """Return each record's ``file``, ``offset``, ``length`` and :meth:`read` columns except ``payload``."""
        return self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            f"{self.folder}/index"
        )

    def read(self, where: Column | str = "true") -> DataFrame:
        """Read and parse the records whose index rows match ``where``.

        Columns: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest`` (Base32-encoded
        SHA-1), ``payload_bytes`` and ``payload``. A revisit record has the digest and size of the
        referenced payload, but a null ``payload``. A corrupt record raises an error.
        """
        return self._fetch(self.index().where(where).select("file", "offset", "length"))

    def read_resolved(self, where: Column | str = "true") -> DataFrame:
        """Like :meth:`read`, but resolve revisits to their response payloads and take ``url`` from the index.

        Each payload is fetched once, however many records share it. The payload stays null for a revisit
        whose response is not in this archive.
        """
        content_key = expr(
            "concat_ws(' ', payload_digest, coalesce(refers_to, page_id)) AS content"
        )
        index = self.index().select("*", content_key)
        requested = index.where(where)
        originals_by_content = index.where("record_type <> 'revisit'").groupBy(
            "content"
        )
        locations = originals_by_content.agg(
            F.min(struct("file", "offset", "length")).alias("place")
        )
        fetched = self._fetch(
            locations.join(requested.select("content").distinct(), "content").select(
                "place.*"
            )
        )
        # Force a sort-merge join: Spark would estimate payload size from the index rows and might broadcast.
        payloads = fetched.select(content_key, "payload").hint("merge")
        return salted_join(requested, payloads, ["content"], "offset", "left").select(
            _RECORD_SCHEMA.names
        )

    def _fetch(self, locations: DataFrame) -> DataFrame:
        folder_uri = HadoopFolder(
            self.spark, self.files_folder or f"{self.folder}/files"
        ).uri()
        # Set the partition count, or Spark would size partitions by the tiny index rows instead of the records.
        partitioned = locations.repartition(
            task_count(self.spark), "file", expr(f"offset DIV {CHUNK_BYTES}")
        )
        return map_partitions(
            partitioned.sortWithinPartitions("file", "offset"),
            lambda batches: _read_records(folder_uri, iter_rows(batches)),
            from_arrow_schema(_RECORD_SCHEMA),
        )


def write_archive(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression_level: int = 4,
) -> Archive:
    """Write one WARC record per page (``page_id``, ``url``, ``html``) and an index to a new ``folder``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written
    as a response and the others as revisits. The payload is the full ``html`` in UTF-8, or empty if null.
    In a record, a missing URL becomes ``about:blank`` and invalid URI characters are percent-encoded; the
    index keeps the original URL. Rows with a null id are dropped, rows sharing an id count as one page,
    other columns are ignored, and empty input produces an empty archive.
    """
    spark = pages.sparkSession
    pages = to_documents(pages, "page_id", "html").select("doc_id", "row.url", "text")
    digests = store(
        pages.where(octet_length("text") >= min_revisit_bytes).select(
            "doc_id", unhex(sha2("text", 256)).alias("digest")
        )
    )
    responses = digests.groupBy("digest").agg(
        F.max("doc_id").alias("refers_to"), count("*").alias("pages")
    )
    revisits = salted_join(digests, responses.where("pages > 1"), ["digest"], "doc_id")
    revisits = store(
        revisits.where("doc_id <> refers_to").select("doc_id", "refers_to")
    )

    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    writer = _WarcWriter(
        HadoopFolder(spark, f"{folder}/files").uri(),
        uuid4(),
        warc_date,
        compression_level,
    )
    records = pages.join(revisits, "doc_id", "left").selectExpr(
        "doc_id", "url", "refers_to", "BINARY(text)"
    )
    map_partitions(
        records, writer.write, from_arrow_schema(_INDEX_SCHEMA)
    ).write.parquet(f"{folder}/index")
    return Archive(spark, folder)


def index_archive(spark: SparkSession, files_folder: str, folder: str) -> Archive:
    """Index the ``.warc.gz`` files under ``files_folder``, such as crawler output, into a new ``folder``.

    Files are read in place, each streamed by a single task. All record types are indexed, including
    duplicates, and a folder without files produces an empty archive. Only records written by
    :func:`write_archive` have a ``page_id`` or ``refers_to``. A file that is corrupt, or not compressed
    per record, raises an error that includes the file name.
    """
    source = HadoopFolder(spark, files_folder)
    folder_uri = source.uri()
    prefix_pattern = f"^[^/]*(//[^/]*)?(/[^/]+){{{source.depth()}}}/"
    warc_files = spark.read.load(
        files_folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (filename,) in iter_rows(batches):
            yield from _index_file(folder_uri, filename)

    filenames = warc_files.select(
        regexp_replace("path", prefix_pattern, "").alias("file")
    )
    map_partitions(
        filenames, index_partition, from_arrow_schema(_INDEX_SCHEMA)
    ).write.parquet(f"{folder}/index")
    return Archive(spark, folder, files_folder)


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted ``(offset, length)`` ranges so that each group can be fetched with a single read."""
    group: list[tuple[int, int]] = []
    for offset, length in ranges:
        if group and (
            offset - sum(group[-1]) > MAX_GAP_BYTES
            or offset + length - group[0][0] > MAX_READ_BYTES
        ):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


@dataclass(frozen=True)
class _WarcWriter:
    folder_uri: str
    archive_id: UUID
    date: str
    compression_level: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write a partition's pages to new files, and yield their index rows."""
        fs, folder = FileSystem.from_uri(self.folder_uri)
        for first_batch in batches:
            fs.create_dir(folder)
            filename = f"{uuid4().hex}.warc.gz"
            with fs.open_output_stream(
                f"{folder}/{filename}", None, buffer_size=MAX_READ_BYTES
            ) as output:
                headers = {
                    "WARC-Filename": filename,
                    "Content-Type": "application/warc-fields",
                }
                output.write(
                    self._record(
                        "warcinfo",
                        filename,
                        headers,
                        b"format: WARC File Format 1.1\r\n",
                    )
                )
                for batch in chain([first_batch], batches):
                    entries = []
                    for page in iter_rows([batch]):
                        metadata, record = self._page_record(*page)
                        entries.append(
                            (*metadata, filename, output.tell(), output.write(record))
                        )
                    yield _to_record_batch(entries, _INDEX_SCHEMA)
                    if output.tell() >= FILE_BYTES:
                        break

    def _page_record(
        self, page_id: int, url: str | None, refers_to: int | None, payload: bytes
    ) -> tuple[tuple, bytes]:
        digest = compute_digest(payload)
        headers = {
            "WARC-Target-URI": quote(url or DEFAULT_URL, safe=string.punctuation),
            "WARC-Payload-Digest": f"sha1:{digest}",
            "Content-Type": "application/http;msgtype=response",
        }
        block = head(
            "HTTP/1.1 200 OK",
            {"Content-Type": _HTML_CONTENT_TYPE, "Content-Length": len(payload)},
        )
        if refers_to is None:
            record_type, block = "response", block + payload
        else:
            record_type = "revisit"
            headers |= {
                "WARC-Profile": REVISIT_PROFILE,
                "WARC-Refers-To": self._record_id(refers_to),
            }
        metadata = page_id, url, record_type, refers_to, digest, len(payload)
        return metadata, self._record(record_type, page_id, headers, block)

    def _record(
        self,
        record_type: str,
        local_id: int | str,
        headers: dict[str, str],
        block: bytes,
    ) -> bytes:
        required = {
            "WARC-Type": record_type,
            "WARC-Record-ID": self._record_id(local_id),
            "WARC-Date": self.date,
        }
        record = (
            head("WARC/1.1", {**required, **headers, "Content-Length": len(block)})
            + block
            + BLANK_LINE
        )
        return zlib.compress(record, self.compression_level, GZIP_WBITS)

    def _record_id(self, local_id: int | str) -> str:
        return f"<{self.archive_id.urn}#{local_id}>"


def _read_records(
    folder_uri: str, locations: Iterable[tuple[str, int, int]]
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(folder_uri)
    for filename, file_locations in groupby(locations, itemgetter(0)):
        with fs.open_input_file(f"{folder}/{filename}") as source:
            for ranges in coalesce_ranges(location[1:] for location in file_locations):
                start = ranges[0][0]
                data = memoryview(source.read_at(sum(ranges[-1]) - start, start))
                members = (data[offset - start :][:length] for offset, length in ranges)
                yield _to_record_batch(
                    [
                        parse_record(zlib.decompress(member, GZIP_WBITS))
                        for member in members
                    ],
                    _RECORD_SCHEMA,
                )


def _index_file(folder_uri: str, filename: str) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(folder_uri)
    with fs.open_input_stream(
        f"{folder}/{filename}", None, buffer_size=MAX_READ_BYTES
    ) as source:
        entries = (
            (*parse_record(data)[:-1], filename, *byte_range)
            for *byte_range, data in iter_gzip_members(source)
        )
        try:
            while batch := list(islice(entries, _ENTRIES_PER_BATCH)):
                yield _to_record_batch(batch, _INDEX_SCHEMA)
        except (KeyError, ValueError, zlib.error) as error:
            raise ValueError(f"{filename} is damaged: {error!r}") from error


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))
