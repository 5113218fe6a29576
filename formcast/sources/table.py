"""Keyed Parquet tables with atomic writes.

Spark cannot merge into Parquet, and overwriting in place loses rows if a job fails midway. Each write
therefore goes to a new folder and is committed by publishing a small manifest of the table's active folders::

    <table>/data/write=<id>/[as_of_date=<date>/]part-*.parquet
    <table>/versions/0000000007

A failed write leaves an orphaned folder. A DataFrame stays pinned to the version it was created from,
so a job can read and rewrite a table in one plan. This module never deletes files.
"""

from __future__ import annotations

import dataclasses
import json
import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, lit, struct, xxhash64

from formcast.operators.bloom import MAX_FILTER_VALUES, build_bloom_filter
from formcast.operators.keyed import MAX_BROADCAST_KEYS, KeyFilter, union_all
from formcast.schemas import TableSpec
from formcast.session import cached, configured
from formcast.sources.files import Folder, VersionedDocument

MAX_FILE_ROWS = 1_000_000
MAX_OPEN_FILES = 8
FOLDERS_PER_MERGE = 8
SMALL_FOLDER_BYTES = 256 * 1024 * 1024

_TINY_FOLDER_BYTES = 16 * 1024
_ADOPTED = "adopted"
_UNIX_EPOCH = date(1970, 1, 1)


class TableNotFound(LookupError):
    pass


class ConstraintViolation(ValueError):
    """Raised when rows violate a table constraint. The table is left unchanged."""


@dataclass(frozen=True)
class TableVersion:
    """The manifest for one version of a table.

    ``adopted`` is an external dataset that is read in place, excluding the partition dates in ``superseded``.
    ``dropped`` lists the files, in that dataset or in ``folders``, whose remaining rows have been rewritten.
    ``tag`` is the latest label set by a writer, which streams use to detect already committed batches.
    """

    number: int = 0
    folders: list[str] = field(default_factory=list)
    adopted: str | None = None
    superseded: list[str] = field(default_factory=list)
    tag: str | None = None
    dropped: list[str] = field(default_factory=list)

    def only(self, folders: list[str]) -> TableVersion:
        return TableVersion(folders=folders, dropped=self.dropped)

    def plus(self, folders: list[str]) -> TableVersion:
        return dataclasses.replace(self, folders=self.folders + folders)

    def without(self, folders: Iterable[str]) -> TableVersion:
        """Return a copy without the given folders. Partitions of the adopted dataset are addressed as folders too."""
        removed_folders = set(folders)
        dates = {
            _get_partition_date(folder)
            for folder in removed_folders
            if folder.startswith(f"{_ADOPTED}/")
        }
        return dataclasses.replace(
            self,
            folders=[
                folder for folder in self.folders if folder not in removed_folders
            ],
            dropped=[
                file
                for file in self.dropped
                if _get_parent_folder(file) not in removed_folders
            ],
            superseded=sorted(dates.union(self.superseded)) if self.adopted else [],
        )


@dataclass(frozen=True)
class WriteResult:
    """The result of a write: the number of rows written and how many of them replaced existing rows."""

    table: Table
    folders: list[str]
    count: int
    replaced: int = 0

    @property
    def rows(self) -> DataFrame:
        """The rows of this write only, read back from storage."""
        return self.table.read(TableVersion(folders=self.folders))


class Table:
    """A versioned Parquet table at a given path. Assumes a single writer at a time; reads never block."""

    def __init__(self, spark: SparkSession, spec: TableSpec, path: str):
        self.spark = spark
        self.spec = spec
        self.path = path
        self._versions = VersionedDocument(spark, f"{path}/versions")

    def version(self, number: int | None = None) -> TableVersion:
        number = self._versions.latest() if number is None else number
        return (
            TableVersion(**json.loads(self._versions.read(number)))
            if number
            else TableVersion()
        )

    def create(self, adopt: str | None = None) -> bool:
        """Create the table if it does not exist, either empty or referencing the Parquet dataset ``adopt`` in place."""
        if self._versions.latest():
            return False
        self._commit(
            TableVersion(adopted=Folder(self.spark, adopt).resolve() if adopt else None)
        )
        return True

    def require(self) -> TableVersion:
        """Return the current version, raising if the table is missing. Writes would create it implicitly."""
        if not (version := self.version()).number:
            raise TableNotFound(f"there is no table at {self.path}")
        return version

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read a version, defaulting to the current one. Columns missing from older files are read as null."""
        return self._located(version or self.require()).drop("_file")

    def read_since(self, number: int) -> DataFrame:
        """Read the current version, flagging rows written after version ``number`` with ``is_new``."""
        current = self.require()
        previous_folders = set(self.version(number).folders)
        added_folders = [
            folder for folder in current.folders if folder not in previous_folders
        ]
        old_df = self.read(current.without(added_folders))
        new_df = self.read(current.only(added_folders))
        return old_df.withColumn("is_new", lit(False)).unionByName(
            new_df.withColumn("is_new", lit(True))
        )

    def append(self, rows: DataFrame, tag: str | None = None) -> WriteResult:
        """Append rows without checking for existing keys."""
        return self._append(self.version(), rows, tag)

    def insert_new(
        self, rows: DataFrame, scope: KeyFilter | None = None
    ) -> WriteResult:
        """Insert the rows whose key is not in the table yet. ``rows`` must have unique keys.

        Passing a ``scope`` that covers the rows avoids shuffling a large table for the anti join. Existing keys are
        never broadcast: they compress so well that Spark would mistake millions of them for a small table.
        """
        version = self.version()
        existing_df = scope.narrow(self.read(version)) if scope else self.read(version)
        return self._append(
            version,
            rows.join(existing_df.hint("merge"), list(self.spec.key), "left_anti"),
        )

    def upsert(self, rows: DataFrame, scope: KeyFilter | None = None) -> WriteResult:
        """Insert rows, replacing existing rows with the same key. ``rows`` must have unique keys.

        The rows are written first, so they are computed once and never cached. Their keys then identify the
        existing files with matches, and only the unmatched rows of those files are rewritten. If there are too
        many keys to broadcast, they are prefiltered to possible matches before the shuffle.
        """
        version = self.version()
        result = self._write(rows)
        existing_df = self._located(version)
        if self.spec.partition:
            existing_df = existing_df.filter(
                self._on_dates(map(_get_partition_date, result.folders))
            )
        keys_df = result.rows
        if result.count > MAX_BROADCAST_KEYS:
            filter_column = next(
                (name for name in self.spec.key if name != self.spec.partition),
                self.spec.partition,
            )
            keys_df = KeyFilter(
                scope.narrow(existing_df) if scope else existing_df, filter_column
            ).narrow(keys_df)
        pending, replaced_count = self._displace(
            version, existing_df, _apply_join_hint(keys_df, result.count), scope
        )
        self._add(pending, result.folders)
        return dataclasses.replace(result, replaced=replaced_count)

    def delete(self, keys_df: DataFrame, scope: KeyFilter | None = None) -> int:
        """Delete rows by key using copy-on-write, and return the number of rows deleted."""
        version = self.require()
        pending, deleted_count = self._displace(
            version, self._located(version), keys_df, scope
        )
        if deleted_count:
            self._commit(pending)
        return deleted_count

    def replace(
        self, rows: DataFrame, check: Callable[[WriteResult], None] | None = None
    ) -> WriteResult:
        """Overwrite the table. ``check`` validates the write before the commit and can raise to abort it."""
        version = self.version()
        result = self._write(rows)
        if check:
            check(result)
        self._commit(TableVersion(version.number, result.folders, tag=version.tag))
        return result

    def replace_dates(self, rows: DataFrame, dates: Iterable[date]) -> WriteResult:
        """Overwrite the partitions present in ``rows``, and clear any other partitions listed in ``dates``."""
        version = self.version()
        result = self._write(rows)
        days = {*map(date.isoformat, dates), *map(_get_partition_date, result.folders)}
        stale_folders = [
            folder for folder in version.folders if _get_partition_date(folder) in days
        ]
        pending = version.without(
            [*stale_folders, *(self._partition_folder(_ADOPTED, day) for day in days)]
        )
        self._commit(pending.plus(result.folders))
        return result

    def truncate(self) -> None:
        self._commit(TableVersion(self.version().number))

    def compact(self) -> WriteResult:
        """Rewrite the table as evenly sized files in one folder, to speed up reads after many small appends."""
        return self.replace(self._evened(self.read()))

    def merge_folders(
        self, max_bytes: float = SMALL_FOLDER_BYTES, transform: Callable | None = None
    ) -> None:
        """Compact folders below ``max_bytes`` once eight share a size tier, applying ``transform`` to their rows.

        When called after every micro-batch, this keeps both the number of small folders and the write amplification
        logarithmic in the number of batches.
        """
        version = self.version()
        dates = {folder: folder.partition("/")[2] for folder in version.folders}
        sizes = {
            folder: self._folder(folder).size()
            for folder in _find_folders_to_compact(dates)
        }
        tiers = {
            folder: (dates[folder], _get_size_tier(size))
            for folder, size in sizes.items()
            if size < max_bytes
        }
        if source_folders := _find_folders_to_compact(tiers):
            result = self._write(
                (transform or self._evened)(self.read(version.only(source_folders)))
            )
            self._commit(version.without(source_folders).plus(result.folders))

    def unused_folders(self) -> list[str]:
        """List folders left by superseded or failed writes. They are safe to delete while no job is using the table."""
        data_folder = Folder(self.spark, f"{self.path}/data")
        in_use = {folder.partition("/")[0] for folder in self.version().folders}
        return [
            f"{data_folder.path}/{name}"
            for name in data_folder.names()
            if name not in in_use
        ]

    def _located(self, version: TableVersion) -> DataFrame:
        """Read a version, adding a ``_file`` column with each row's source file.

        Filtering on ``_file`` prunes whole files, but Spark also evaluates the predicate on every row it reads.
        Folders with no dropped files are therefore read without the filter.
        """
        spec, data_path = self.spec, f"{self.path}/data"
        partial_folders = set(map(_get_parent_folder, version.dropped))
        is_live = ~col("_file").isin(*version.dropped)
        dfs = []
        if version.adopted:
            partition_expr = (
                f", '/{spec.partition}=', string({spec.partition})"
                if spec.partition
                else ""
            )
            file_expr = f"concat('{_ADOPTED}'{partition_expr}, '/', _metadata.file_path) AS _file"
            df = self.spark.read.schema(spec.ddl).parquet(version.adopted)
            df = df.filter(f"NOT {self._on_dates(version.superseded)}").selectExpr(
                *spec.columns, file_expr
            )
            dfs.append(df.filter(is_live) if version.dropped else df)
        for is_partial in (False, True):
            if paths := [
                f"{data_path}/{name}"
                for name in version.folders
                if (name in partial_folders) == is_partial
            ]:
                file_expr = f"substring_index(_metadata.file_path, '/', {-3 if spec.partition else -2}) AS _file"
                reader = self.spark.read.schema(f"{spec.ddl}, write string").option(
                    "basePath", data_path
                )
                df = reader.parquet(*paths).selectExpr(*spec.columns, file_expr)
                dfs.append(df.filter(is_live) if is_partial else df)
        return union_all(
            dfs
            or [create_empty_dataframe(self.spark, spec).withColumn("_file", lit(""))]
        )

    def _displace(
        self,
        version: TableVersion,
        existing_df: DataFrame,
        keys_df: DataFrame,
        scope: KeyFilter | None,
    ) -> tuple[TableVersion, int]:
        """Remove existing rows matching ``keys_df``, and return the uncommitted version and the number removed."""
        join_keys = list(self.spec.key)
        candidates_df = (scope.narrow(existing_df) if scope else existing_df).select(
            *join_keys, "_file"
        )
        with cached(candidates_df.join(keys_df, join_keys, "left_semi")) as matched_df:
            matches_by_file = dict(matched_df.groupBy("_file").count().collect())
            if not (count := sum(matches_by_file.values())):
                return version, 0
            affected_df = existing_df.filter(col("_file").isin(*matches_by_file))
            rewritten = self._write_others(
                affected_df, matched_df.select(*join_keys), count
            )
        dropped = {*version.dropped, *matches_by_file}
        emptied = [
            folder
            for folder in set(map(_get_parent_folder, matches_by_file)).intersection(
                version.folders
            )
            if all(
                f"{folder}/{name}" in dropped
                for name in self._folder(folder).names()
                if name.endswith(".parquet")
            )
        ]
        return (
            dataclasses.replace(version, dropped=sorted(dropped))
            .without(emptied)
            .plus(rewritten.folders),
            count,
        )

    def _write_others(
        self, rows: DataFrame, keys_df: DataFrame, count: int
    ) -> WriteResult:
        """Rewrite existing ``rows``, excluding the ``count`` rows that match ``keys_df``.

        When most rows of a large input are removed, as in a daily rerun, only the key columns are joined first.
        A Bloom filter then limits the full-row shuffle to rows that may be retained.
        """
        join_keys = list(self.spec.key)
        removed_keys_df = _apply_join_hint(keys_df, count)
        if count <= MAX_BROADCAST_KEYS or (
            retained_count := rows.count() - count
        ) > min(count, MAX_FILTER_VALUES):
            return self._write(rows.join(removed_keys_df, join_keys, "left_anti"))
        with cached(
            rows.join(removed_keys_df, join_keys, "left_anti").select(
                struct(*join_keys).alias("_key")
            )
        ) as retained_df:
            might_contain = build_bloom_filter(
                retained_df.select(xxhash64("_key").alias("hash")), retained_count
            )
            candidates_df = rows.filter(might_contain(xxhash64(struct(*join_keys))))
            return self._write(
                candidates_df.join(
                    _apply_join_hint(retained_df, retained_count),
                    struct(*join_keys) == col("_key"),
                    "left_semi",
                )
            )

    def _folder(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/data/{name}")

    def _evened(self, rows: DataFrame) -> DataFrame:
        return rows.hint("rebalance", *filter(None, [self.spec.partition]))

    def _on_dates(self, dates: Iterable[str]) -> str:
        date_literals = ", ".join(f"DATE '{day}'" for day in dates)
        return (
            f"({self.spec.partition} IN ({date_literals}))"
            if date_literals
            else "false"
        )

    def _partition_folder(self, folder: str, day: date | str) -> str:
        return f"{folder}/{self.spec.partition}={day}"

    def _append(
        self, version: TableVersion, rows: DataFrame, tag: str | None = None
    ) -> WriteResult:
        result = self._write(rows)
        self._add(dataclasses.replace(version, tag=tag or version.tag), result.folders)
        return result

    def _write(self, rows: DataFrame) -> WriteResult:
        """Write rows to a new, uncommitted folder, counting them and checking required columns in the same pass."""
        spec = self.spec
        folder = f"write={uuid.uuid4().hex}"
        observation = Observation()
        null_predicate = (
            " OR ".join(f"{name} IS NULL" for name in spec.required) or "false"
        )
        metric_exprs = ["count(*) AS rows", f"count_if({null_predicate}) AS incomplete"]
        if spec.partition:
            metric_exprs.append(f"collect_set(unix_date({spec.partition})) AS days")
        typed_df = rows.selectExpr(
            *[
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in spec.types.items()
            ]
        )
        sorted_df = (
            typed_df.sortWithinPartitions(*spec.sorted_by)
            if spec.sorted_by
            else typed_df
        )
        writer = sorted_df.observe(observation, *map(expr, metric_exprs)).write.option(
            "maxRecordsPerFile", MAX_FILE_ROWS
        )
        # Concurrent writers keep one file open per date, so a task only sorts by date if it exceeds that limit.
        writer_conf = (
            {"spark.sql.maxConcurrentOutputFileWriters": MAX_OPEN_FILES}
            if spec.partition
            else {}
        )
        with configured(rows.sparkSession, writer_conf):
            writer.parquet(
                f"{self.path}/data/{folder}",
                partitionBy=spec.partition,
                compression="zstd",
            )

        metrics = observation.get
        if metrics["incomplete"]:
            raise ConstraintViolation(
                f"{metrics['incomplete']} rows for {spec.name} lack one of {spec.required}"
            )
        if spec.partition:
            folders = [
                self._partition_folder(folder, _UNIX_EPOCH + timedelta(day))
                for day in sorted(metrics["days"])
            ]
        else:
            folders = [folder] if metrics["rows"] else []
        return WriteResult(self, folders, metrics["rows"])

    def _add(self, version: TableVersion, folders: list[str]) -> None:
        """Commit ``version`` with ``folders`` added. Skip the commit if there are none and the table exists."""
        if folders or not version.number:
            self._commit(version.plus(folders))

    def _commit(self, pending: TableVersion) -> None:
        """Publish ``pending`` as the next version after the one it was derived from."""
        next_version = dataclasses.replace(pending, number=pending.number + 1)
        self._versions.publish(
            next_version.number,
            json.dumps(dataclasses.asdict(next_version), indent=1).encode(),
        )


def create_empty_dataframe(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Create a DataFrame with the schema of ``spec`` that the optimizer recognises as empty."""
    null_columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in spec.types.items()
    )
    return spark.sql(f"SELECT {null_columns} LIMIT 0")


def _apply_join_hint(keys_df: DataFrame, count: int) -> DataFrame:
    """Choose the join strategy by row count, since Spark underestimates the size of highly compressed key columns."""
    return keys_df.hint("broadcast" if count <= MAX_BROADCAST_KEYS else "merge")


def _find_folders_to_compact(group_by_folder: dict) -> list[str]:
    """Return the folders in groups of at least ``FOLDERS_PER_MERGE``."""
    group_sizes = Counter(group_by_folder.values())
    return [
        folder
        for folder, group in group_by_folder.items()
        if group_sizes[group] >= FOLDERS_PER_MERGE
    ]


def _get_size_tier(size: int) -> int:
    return int(math.log(max(size / _TINY_FOLDER_BYTES, 1), FOLDERS_PER_MERGE))


def _get_parent_folder(file: str) -> str:
    return file.rpartition("/")[0]


def _get_partition_date(folder: str) -> str:
    return folder.rpartition("=")[2]
