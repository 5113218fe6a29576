"""Session settings and the shared scratch space that jobs use for intermediate results."""

from __future__ import annotations

import math
import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow cached batches to be coalesced too, so that a small load writes few files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A micro-batch runs more distinct stages than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing call sites and formatting full query plans take longer than a small job itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}

TASK_ROWS_SETTING = "spark.formcast.taskRows"
DEFAULT_TASK_ROWS = 500_000
# Approximate compressed size of a stat line or feature row. Spark sizes tasks by compressed bytes.
_BYTES_PER_ROW = 32
_TASK_BYTES_SETTINGS = (
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
    "spark.sql.files.maxPartitionBytes",
)


def build_session(
    app_name: str = "formcast", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. Results do not depend on any of them."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def configured(
    spark: SparkSession, settings: Mapping[str, int | str]
) -> Iterator[None]:
    """Temporarily override session settings. Overrides are visible to other threads, so must not affect results."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def size_tasks_for_rows(spark: SparkSession, rows: int) -> AbstractContextManager[None]:
    """Temporarily tune scan and shuffle partitioning to a fixed task size, given the row count ``rows``.

    Larger inputs then produce more tasks rather than larger ones, whose sorts would spill. Unlike ``repartition``,
    this still lets adaptive execution split a skewed key. Settings that already give smaller tasks are preserved.
    """
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    if rows <= rows_per_task:
        return configured(spark, {})
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(rows / rows_per_task),
    )
    size_settings = {
        name: min(
            _parse_byte_size(spark.conf.get(name)), rows_per_task * _BYTES_PER_ROW
        )
        for name in _TASK_BYTES_SETTINGS
    }
    return configured(
        spark, {"spark.sql.shuffle.partitions": num_partitions, **size_settings}
    )


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ("", *"kmgtp").index(unit)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session falls back to a temporary folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="formcast-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to scratch space as Parquet and read them back, so the result survives executor loss."""
    path = new_scratch_path(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few rows of metrics, using Arrow to avoid starting Python workers to read them."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist them on exit. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
