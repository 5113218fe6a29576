"""Record-level web archive I/O: read ARC (versions 1 and 2), and read and write WARC 1.1 (ISO 28500)."""

from __future__ import annotations

import gzip
import io
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from hashlib import sha1
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa

# Maps each string column to its WARC header field.
WARC_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "truncated": "WARC-Truncated",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
}
RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        **dict.fromkeys(WARC_HEADER_FIELDS, pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)
HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

# Old crawlers left spaces in URLs and content types, so fields are matched from both ends of the line. The atomic
# group tries only the first date, which keeps matching linear-time on long non-header lines.
_ARC_HEADER_PREFIX = rb"(?>(?P<url>.*?) (?P<ip>\S+) (?P<date>\d{8,14}) )(?P<type>.*)"
_ARC_EXTRA_FIELDS = {
    b"1": b"",
    b"2": rb" (?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\d+) (?P<file>\S+)",
}
_ARC_HEADER_PATTERNS = {
    version: re.compile(
        _ARC_HEADER_PREFIX + extra_fields + rb" (?P<length>\d{1,18})\s*"
    )
    for version, extra_fields in _ARC_EXTRA_FIELDS.items()
}
_HTTP_HEAD_PATTERN = re.compile(rb"HTTP/.*?\n\r?\n", re.DOTALL)
_URI_CHARACTERS = "%:/?#[]@!$&'()*+,;="

Parser = Callable[[BinaryIO, str], Iterator[dict]]


def compute_digest(data: bytes) -> str:
    return "sha1:" + b32encode(sha1(data).digest()).decode()


def make_record_id(name: str) -> str:
    """Derive a deterministic record id from ``name``, so task retries and reruns produce the same id."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def read_archive(parser: Parser, path: str, content: bytes) -> Iterator[dict]:
    """Yield a file's records, decompressing incrementally. Corrupt gzip data produces a final error row."""
    stream = io.BytesIO(content)
    try:
        for record in parser(
            (
                gzip.GzipFile(fileobj=stream)
                if content.startswith(b"\x1f\x8b")
                else stream
            ),
            path,
        ):
            yield {"archive": path, **record}
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {"archive": path, "problem": "damaged_compression"}


def parse_arc(stream: BinaryIO, path: str) -> Iterator[dict]:
    """Yield each ARC record as its WARC equivalent. A ``filedesc`` record sets the version for subsequent headers."""
    version, offset, is_resyncing = b"1", 0, False
    while line := stream.readline():
        start, offset = offset, offset + len(line)
        is_filedesc = line.startswith(b"filedesc:")
        header = _ARC_HEADER_PATTERNS[b"1" if is_filedesc else version].fullmatch(line)
        if header:
            block = _read_up_to(stream, int(header["length"]))
            offset, is_resyncing = offset + len(block), False
            if is_filedesc:
                version = block.partition(b" ")[0]
            if version not in _ARC_HEADER_PATTERNS:
                yield {"offset": start, "problem": "unknown_version"}
                return
            yield {
                "offset": start,
                "record_id": make_record_id(f"{path}#{start}"),
                **_arc_to_warc_record(header, block),
            }
        elif line.strip() and not is_resyncing:
            is_resyncing = True
            yield {"offset": start, "problem": "unreadable_header"}


def _arc_to_warc_record(header: re.Match, block: bytes) -> dict:
    http_head = _extract_http_head(block)
    scheme = header["url"].partition(b":")[0]
    declared_type = header["type"].decode("latin-1")
    if scheme == b"filedesc":
        record_type = "metadata"
        content_type = "text/plain"
    elif http_head:
        record_type = "response"
        content_type = HTTP_RESPONSE_CONTENT_TYPE
    else:
        record_type = "response" if scheme == b"dns" else "resource"
        content_type = (
            declared_type if "/" in declared_type else "application/octet-stream"
        )
    date = _to_iso_date(header["date"].decode())
    is_truncated = len(block) < int(header["length"])
    return {
        "record_type": record_type,
        "date": date or UNKNOWN_DATE,
        "target_uri": quote(header["url"], _URI_CHARACTERS),
        "ip_address": (
            None
            if header["ip"] in (b"-", b"0", b"0.0.0.0")
            else header["ip"].decode("latin-1")
        ),
        "content_type": content_type,
        "payload_digest": compute_digest(block[len(http_head) :]),
        "truncated": "unspecified" if is_truncated else None,
        "http_head": http_head,
        "payload": block[len(http_head) :],
        "problem": "cut_off" if is_truncated else None if date else "impossible_date",
    }


def format_warc(record: dict) -> bytes:
    """Serialize a record as WARC. Null fields are omitted, and line breaks within a field are replaced with spaces."""
    block = (record.get("http_head") or b"") + (record.get("payload") or b"")
    fields = {
        name: " ".join(record[column].splitlines())
        for column, name in WARC_HEADER_FIELDS.items()
        if record.get(column)
    }
    fields |= {"WARC-Block-Digest": compute_digest(block), "Content-Length": len(block)}
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"".join([b"WARC/1.1\r\n", header.encode(), b"\r\n", block, b"\r\n\r\n"])


def parse_warc(stream: BinaryIO, path: str) -> Iterator[dict]:
    """Yield each WARC record, validating its block against the declared SHA-1 digest if there is one."""
    is_resyncing = False
    while line := stream.readline():
        if not line.strip():
            continue
        offset = stream.tell() - len(line)
        fields = _parse_header_fields(stream) if line.startswith(b"WARC/") else {}
        if not re.fullmatch(r"[0-9]{1,18}", fields.get("content-length", "")):
            if not is_resyncing:
                yield {"offset": offset, "problem": "unreadable_header"}
            is_resyncing = True
            continue
        block = _read_up_to(stream, int(fields["content-length"]))
        is_resyncing = False
        record = {
            column: fields.get(name.lower())
            for column, name in WARC_HEADER_FIELDS.items()
        }
        http_head = (
            _extract_http_head(block)
            if fields.get("content-type", "").startswith("application/http")
            else b""
        )
        declared_digest = fields.get("warc-block-digest", "")
        if len(block) < int(fields["content-length"]):
            record["problem"] = "cut_off"
        elif declared_digest.startswith("sha1:") and declared_digest != compute_digest(
            block
        ):
            record["problem"] = "wrong_digest"
        yield {
            **record,
            "offset": offset,
            "http_head": http_head,
            "payload": block[len(http_head) :],
        }


def _parse_header_fields(stream: BinaryIO) -> dict[str, str]:
    fields = {}
    while line := stream.readline().strip():
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _extract_http_head(block: bytes) -> bytes:
    match = _HTTP_HEAD_PATTERN.match(block)
    return match[0] if match else b""


def _to_iso_date(digits: str) -> str | None:
    """Convert ``YYYYMMDDhhmmss``, whose time part may be truncated, to ISO 8601. Return None if it is invalid."""
    digits = digits.ljust(14, "0")
    try:
        timestamp = datetime(
            int(digits[:4]),
            *(int(digits[i : i + 2]) for i in range(4, 14, 2)),
            tzinfo=UTC,
        )
    except ValueError:
        return None
    return timestamp.isoformat().replace("+00:00", "Z")


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt declared length cannot trigger a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, 1 << 22))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
