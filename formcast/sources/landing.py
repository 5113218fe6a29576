"""The landing zone: one directory per feed, to which a fetcher continually adds files."""

from __future__ import annotations

import dataclasses
import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from formcast.schemas import GAME_FEEDS, TableSpec
from formcast.sources.files import Folder
from formcast.sources.table import create_empty_dataframe

_WRITE_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
# Gzip files are not splittable and are each read by a single task, so keep them small.
_JSON_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 10_000}
_SOURCE_METADATA_TYPES = {
    "file": "string",
    "file_size": "bigint",
    "landed_ts": "timestamp",
    "damaged_text": "string",
}
_FILE_METADATA_EXPRS = [
    "_metadata.file_path AS file",
    "_metadata.file_size AS file_size",
]


class Landing:
    """Reads and writes feeds as JSON Lines, and table rows as Parquet, under ``<root>/<name>/``.

    A game feed may be partitioned into ``feed_date=<date>`` subdirectories, which enables partition pruning.
    ``max_batch_bytes`` limits the bytes that a stream reads from each feed per micro-batch.

    Game feed records are independent, so a corrupt line does not affect the others, and a missing feed directory is
    treated as empty. For other sources both are errors: skipping a line could make a partial roster look complete.
    """

    def __init__(
        self, spark: SparkSession, root: str, max_batch_bytes: int | None = None
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.max_batch_bytes = max_batch_bytes

    def folder(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.name}"

    def read(self, spec: TableSpec) -> DataFrame:
        """Read all landed records, excluding corrupt ones. Fields outside the declared schema are ignored."""
        return drop_corrupt_lines(self.scan(spec))

    def scan(self, spec: TableSpec, paths: Sequence[str] | None = None) -> DataFrame:
        """Read all files, or only ``paths``, adding the ``file``, ``file_size`` and ``landed_ts`` metadata columns.

        ``damaged_text`` holds any line that is malformed JSON, does not match the declared types or has no ``seq``.
        """
        if self._is_absent(spec) if paths is None else not paths:
            return create_empty_dataframe(
                self.spark,
                dataclasses.replace(
                    spec, types={**spec.types, **_SOURCE_METADATA_TYPES}
                ),
            )
        if paths is None:
            return _load(self.spark.read, self.folder(spec), spec, spec.ddl)
        glob_escaped_paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(path)) for path in paths
        ]
        return _load(
            self.spark.read.option("basePath", self.folder(spec)),
            glob_escaped_paths,
            spec,
            spec.ddl,
        )

    def files(self, spec: TableSpec) -> DataFrame:
        """List the ``file`` path and ``file_size`` of every landed file without reading its contents."""
        if self._is_absent(spec):
            return self.scan(spec).select("file", "file_size")
        return (
            self.spark.read.format("binaryFile")
            .load(self.folder(spec))
            .selectExpr(*_FILE_METADATA_EXPRS)
        )

    def stream(self, spec: TableSpec) -> DataFrame:
        """Return the streaming equivalent of ``scan``, in file arrival order. Works before any file has landed."""
        Folder(self.spark, self.folder(spec)).create()
        reader = self.spark.readStream
        if self.max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", self.max_batch_bytes)
        # Put the partition column last: partition discovery moves it there, and Spark matches batches by position.
        columns = sorted(spec.columns, key=lambda name: name == spec.partition)
        return _load(
            reader,
            self.folder(spec),
            spec,
            ", ".join(f"{name} {spec.types[name]}" for name in columns),
        )

    def deliver(self, spec: TableSpec, df: DataFrame) -> None:
        """Append ``df`` to the landing zone as new files, for example to replay an archived feed."""
        options = _WRITE_OPTIONS | (_JSON_OPTIONS if spec.file_format == "json" else {})
        df.selectExpr(*spec.columns).write.save(
            self.folder(spec), spec.file_format, "append", **options
        )

    def _is_absent(self, spec: TableSpec) -> bool:
        root = Folder(self.spark, self.root)
        return spec in GAME_FEEDS and root.has(".") and not root.has(spec.name)


def drop_corrupt_lines(raw_df: DataFrame) -> DataFrame:
    """Filter out corrupt records and drop the source metadata columns."""
    return raw_df.filter("damaged_text IS NULL").drop(*_SOURCE_METADATA_TYPES)


def _load(
    reader: DataFrameReader | DataStreamReader,
    paths: str | list[str],
    spec: TableSpec,
    ddl: str,
) -> DataFrame:
    if spec in GAME_FEEDS:
        raw_df = reader.load(
            paths,
            spec.file_format,
            f"unparsed string, {ddl}",
            columnNameOfCorruptRecord="unparsed",
        )
        corrupt_record_expr = f"coalesce(unparsed, if(seq IS NULL, to_json(struct({', '.join(spec.columns)})), NULL))"
    else:
        raw_df = reader.load(paths, spec.file_format, ddl, mode="FAILFAST")
        corrupt_record_expr = "string(NULL)"
    landed_ts_expr = "_metadata.file_modification_time AS landed_ts"
    return raw_df.selectExpr(
        *spec.columns,
        *_FILE_METADATA_EXPRS,
        landed_ts_expr,
        f"{corrupt_record_expr} AS damaged_text",
    )
