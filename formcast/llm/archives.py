"""Convert legacy ARC archives to WARC. All I/O uses Spark's readers and writers, so any supported storage works.

Records follow ``records.RECORD_SCHEMA``. Files are the unit of parallelism and may be up to 2 GB each; a task holds
one raw file in memory and decompresses one record at a time.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    endswith,
    expr,
    lit,
    min_by,
    octet_length,
    struct,
    when,
)

from formcast.llm.batches import SLICE_BYTES, split_batches
from formcast.llm.frames import join_lookup, map_batches, stored
from formcast.llm.records import (
    RECORD_SCHEMA,
    Parser,
    format_warc,
    parse_arc,
    parse_warc,
    read_archive,
    make_record_id,
)
from formcast.sources.files import Folder

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
GZIP_MEMBER_SCHEMA = pa.schema({"member": pa.binary()})
_GZIP_LEVEL = 3


def convert_arc_to_warc(
    spark: SparkSession,
    source: str,
    target: str,
    precedence: Sequence[Column | str] = ("date",),
    min_bytes: int = 0,
) -> None:
    """Convert all ARC files under ``source`` to WARC in the new directory ``target``, deduplicating payloads."""
    write_warc(mark_revisits(read_arc(spark, source), precedence, min_bytes), target)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped ARC files (version 1 or 2) as equivalent WARC records.

    The record id is derived from the file and offset. HTTP and DNS responses map to ``response``, the file header to
    ``metadata``, and anything else to ``resource``. Corruption is reported in ``problem`` and never fails the job:
    records that are truncated or have an invalid date are kept, and an unparseable byte range yields one row with a
    null type. An empty file or directory yields no rows.
    """
    return _read_archives(spark, path, parse_arc)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files. Corruption, including a bad block digest, is reported as in ``read_arc``."""
    return _read_archives(spark, path, parse_warc)


def mark_revisits(
    records: DataFrame,
    precedence: Sequence[Column | str] = ("date",),
    min_bytes: int = 0,
) -> DataFrame:
    """Convert responses with duplicate payloads to revisit records that reference the original.

    Only untruncated responses with payloads of at least ``min_bytes`` are eligible. The original is the first record
    ordered by ``precedence`` (nulls first), then by record id. A revisit keeps its HTTP headers and payload digest
    but has an empty payload. Only duplicated digests are joined back to the records.
    """
    is_eligible = expr(
        f"record_type = 'response' AND truncated IS NULL AND octet_length(payload) >= {min_bytes:d}"
    )
    first_record = min_by(
        struct("record_id", "target_uri", "date"), struct(*precedence, "record_id")
    )
    by_digest = records.filter(is_eligible).groupBy(
        col("payload_digest").alias("digest")
    )
    digest_stats = by_digest.agg(first_record.alias("first"), count("*").alias("uses"))
    originals = stored(digest_stats.filter("uses > 1"), "originals")

    keyed = records.select(
        struct("*").alias("record"),
        when(is_eligible, col("payload_digest")).alias("digest"),
    )
    revisit = (
        col("record")
        .withField("record_type", lit("revisit"))
        .withField("profile", lit(IDENTICAL_PAYLOAD_PROFILE))
        .withField("refers_to", col("first.record_id"))
        .withField("refers_to_uri", col("first.target_uri"))
        .withField("refers_to_date", col("first.date"))
        .withField("payload", lit(b""))
    )
    output_record = when(
        col("record.record_id") != col("first.record_id"), revisit
    ).otherwise(col("record"))
    joined = join_lookup(
        keyed, originals, "digest", octet_length(col("first").cast("string"))
    )
    return joined.select(output_record.alias("record")).select("record.*")


def write_warc(records: DataFrame, path: str) -> None:
    """Write one ``.warc.gz`` file per partition to a new directory.

    Each file has a ``warcinfo`` record followed by one gzip member per record. Rows with a null type only report
    corruption and are skipped.
    """
    typed_records = records.filter("record_type IS NOT NULL").select(
        *RECORD_SCHEMA.names
    )
    write_gzip_members(
        map_batches(typed_records, _compress_records, GZIP_MEMBER_SCHEMA),
        path,
        ".warc.gz",
    )


def write_gzip_members(members: DataFrame, path: str, suffix: str) -> None:
    """Concatenate each partition's ``member`` values into a file, using Spark's text writer and its commit protocol.

    The writer appends a line separator to every row. A gzip member ends with its uncompressed size, so its last byte
    is zero unless it is very large, in which case an empty member is appended. That trailing zero is stripped from
    each row and restored by the NUL separator.
    """
    ends_in_zero = endswith("member", lit(b"\0"))
    padded = when(ends_in_zero, col("member")).otherwise(
        concat("member", lit(gzip.compress(b"", mtime=0)))
    )
    rows = members.select(padded.alias("whole")).selectExpr(
        "string(substring(whole, 1, length(whole) - 1))"
    )
    rows.write.text(path, compression="none", lineSep="\0")
    output_dir = Folder(members.sparkSession, path)
    for name in output_dir.names():
        if name.endswith(".txt"):
            output_dir.rename(name, name.removesuffix(".txt") + suffix)


def _read_archives(spark: SparkSession, path: str, parser: Parser) -> DataFrame:
    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for file_path, content in (
            file for batch in batches for file in zip(batch["path"], batch["content"])
        ):
            for record in read_archive(parser, file_path.as_py(), content.as_py()):
                buffer.append(record)
                buffered_bytes += len(record.get("payload", b"")) + 512
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)

    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return map_batches(files.select("path", "content"), parse_files, RECORD_SCHEMA)


def _compress_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_index, batch in enumerate(split_batches(batches, "payload")):
        rows = batch.to_pylist()
        rows = rows if batch_index else [_build_warcinfo(rows[0]), *rows]
        yield pa.record_batch(
            [[gzip.compress(format_warc(row), _GZIP_LEVEL, mtime=0) for row in rows]],
            GZIP_MEMBER_SCHEMA,
        )


def _build_warcinfo(first_record: dict) -> dict:
    return {
        "record_type": "warcinfo",
        "record_id": make_record_id(f"before {first_record['record_id']}"),
        "date": first_record["date"],
        "content_type": "application/warc-fields",
        "payload": b"software: formcast\r\nformat: WARC File Format 1.1\r\n",
    }
