"""Low-level WARC record handling: headers, payload digests and per-record gzip members."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

GZIP_WBITS = 16 + zlib.MAX_WBITS
BLANK_LINE = b"\r\n\r\n"
# A larger gzip member raises an error. It usually means the file was compressed whole, not per record.
MAX_RECORD_BYTES = 256 << 20

_SCAN_BYTES = 64 << 10
_HEADER_END_PATTERN = re.compile(rb"\n\r?\n")
_SHA1_PATTERN = re.compile(r"sha1:([A-Z2-7]{32})")
_PAGE_RECORD_ID_PATTERN = re.compile(r"<urn:uuid:[0-9a-f-]+#(-?[0-9]+)>")


class WarcRecord(NamedTuple):
    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_digest: str | None
    payload_bytes: int | None
    payload: bytes | None


def head(start_line: str, headers: dict) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + BLANK_LINE


def compute_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def parse_record(data: bytes) -> WarcRecord:
    """Parse one complete WARC 1.0 or 1.1 record. The payload is the content block without HTTP headers."""
    headers, body = _split_headers(data)
    block_size = int(headers.get("content-length", -1))
    if (
        not data.startswith(b"WARC/")
        or not 0 <= block_size <= len(body)
        or body[block_size:].strip()
    ):
        raise ValueError("a gzip member must hold exactly one WARC record")
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        _split_headers(body[:block_size]) if is_http else ({}, body[:block_size])
    )

    page_id = _parse_page_id(headers["warc-record-id"])
    record_type = headers["warc-type"]
    url = headers.get("warc-target-uri")
    if url and data.startswith(b"WARC/1.0"):
        url = url.strip("<>")
    digest_match = _SHA1_PATTERN.fullmatch(headers.get("warc-payload-digest", ""))
    if record_type == "revisit":
        refers_to = _parse_page_id(headers.get("warc-refers-to", ""))
        length = http_headers.get("content-length", "")
        payload_bytes = int(length) if length.isdecimal() else None
        return WarcRecord(
            page_id,
            url,
            record_type,
            refers_to,
            digest_match and digest_match[1],
            payload_bytes,
            None,
        )
    digest = compute_digest(payload)
    # Skip validation for transfer-encoded payloads: crawlers disagree on whether the digest covers the encoding.
    if (
        digest_match
        and digest_match[1] != digest
        and "transfer-encoding" not in http_headers
    ):
        raise ValueError(
            f"the payload of {headers['warc-record-id']} does not match its digest"
        )
    return WarcRecord(page_id, url, record_type, None, digest, len(payload), payload)


def iter_gzip_members(source: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each member of a gzip file."""
    offset, buffer = 0, b""
    while buffer := buffer or source.read(_SCAN_BYTES):
        decompressor = zlib.decompressobj(GZIP_WBITS)
        content = bytearray()
        length = 0
        while not decompressor.eof:
            buffer = buffer or source.read(_SCAN_BYTES)
            if not buffer or len(content) > MAX_RECORD_BYTES:
                raise ValueError(f"the record at byte {offset} is cut off or too large")
            content += decompressor.decompress(buffer)
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, bytes(content)
        offset += length


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its headers, keyed by lowercase name, and its body."""
    header_end = _HEADER_END_PATTERN.search(message)
    header_size = header_end.end() if header_end else len(message)
    lines = (
        line.partition(":")
        for line in message[:header_size].decode(errors="replace").split("\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, message[
        header_size:
    ]


def _parse_page_id(record_id: str) -> int | None:
    match = _PAGE_RECORD_ID_PATTERN.fullmatch(record_id)
    return int(match[1]) if match else None
