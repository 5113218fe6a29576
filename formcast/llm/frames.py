"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    broadcast,
    col,
    floor,
    inline,
    lit,
    log2,
    nullifzero,
    octet_length,
    struct,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from formcast.llm.batches import coalesce_batches, release_memory, rebatch_by_group
from formcast.session import new_scratch_path

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
_BYTES_PER_HASH_ENTRY = 48
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialise ``rows`` as Parquet in shared scratch storage, which survives executor loss, and read them back.

    Upstream shuffle files are cleaned up immediately rather than at the next garbage collection.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    previous_setting = spark.conf.get(_RELEASE_SHUFFLES)
    spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        # Rows may be wide, so row groups are kept small and their size is checked after every row.
        write_options = {
            "parquet.block.size": 16 * 1024 * 1024,
            "parquet.page.size.row.check.min": 1,
        }
        rows.write.options(**write_options).parquet(path, compression="zstd")
    finally:
        spark.conf.set(_RELEASE_SHUFFLES, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def broadcast_if_small(rows: DataFrame, row_bytes: Column) -> DataFrame:
    """Add a broadcast hint if the estimated size is within ``MAX_BROADCAST_BYTES``. Larger inputs use a shuffle join."""
    total_bytes = rows.agg(F.sum(row_bytes + _BYTES_PER_HASH_ENTRY)).first()[0] or 0
    return broadcast(rows) if total_bytes <= MAX_BROADCAST_BYTES else rows


def join_lookup(
    rows: DataFrame, table: DataFrame, key: str, value_bytes: Column
) -> DataFrame:
    """Left-join ``rows`` to a lookup ``table`` that is unique on ``key`` and holds each key's frequency in ``uses``.

    The hottest keys are broadcast, up to ``MAX_BROADCAST_BYTES``. If the whole table does not fit, the remaining rows
    are read again and shuffle-joined. Hot keys and null keys never reach that shuffle.
    """
    freq_bucket = floor(log2("uses"))
    entry_bytes = octet_length(key) + zeroifnull(value_bytes)
    bucket_sizes = sorted(
        table.groupBy(freq_bucket)
        .agg(F.sum(entry_bytes + _BYTES_PER_HASH_ENTRY))
        .collect(),
        reverse=True,
    )
    cumulative_bytes = accumulate(size for _, size in bucket_sizes)
    overflow_buckets = [
        bucket
        for (bucket, _), total in zip(bucket_sizes, cumulative_bytes)
        if total > MAX_BROADCAST_BYTES
    ]
    if not overflow_buckets:
        return rows.join(broadcast(table), key, "left").drop("uses")

    hot_lookup = table.where(freq_bucket > overflow_buckets[0])
    cold_lookup = table.where(freq_bucket <= overflow_buckets[0])
    broadcast_joined = rows.join(broadcast(hot_lookup), key, "left").where(
        col("uses").isNotNull() | col(key).isNull()
    )
    remaining_rows = rows.where(col(key).isNotNull()).join(
        broadcast(hot_lookup), key, "left_anti"
    )
    return broadcast_joined.unionByName(
        remaining_rows.join(cold_lookup, key, "left")
    ).drop("uses")


def distinct_values(rows: DataFrame, column: str, max_values: int) -> list:
    """Return a column's sorted distinct non-null values. Raise ``ValueError`` if there are more than ``max_values``."""
    values = (
        rows.select(column)
        .dropna()
        .distinct()
        .orderBy(column)
        .limit(max_values + 1)
        .collect()
    )
    if len(values) > max_values:
        raise ValueError(f"{column} has more than {max_values} distinct values")
    return [value for (value,) in values]


def position_in(values: Sequence[str], column: str) -> Column:
    """Return the 0-based index of a column's value in ``values``, or null if it is not found."""
    return (
        nullifzero(array_position(lit(list(values)).cast("array<string>"), col(column)))
        - 1
    ).cast("int")


def with_struct_fields(rows: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing those of the same name.

    Unnesting through a generator prevents Spark from re-evaluating the struct for a filter on one of its fields.
    """
    unnested = rows.select(struct("*").alias("given"), inline(array(struct_column)))
    new_columns = unnested.columns[1:]
    return unnested.select(
        *(col("given")[name].alias(name) for name in rows.drop(*new_columns).columns),
        *new_columns,
    )


def make_arrow_udf(
    function: Callable[..., pa.Array], return_type: pa.DataType
) -> Callable[..., Column]:
    """Create an ``arrow_udf`` from an Arrow return type, releasing working memory after each batch."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        result = function(*columns)
        release_memory()
        return result

    return arrow_udf(process_batch, from_arrow_type(return_type))


def map_batches(rows: DataFrame, function: Callable, schema: pa.Schema) -> DataFrame:
    """Apply ``mapInArrow`` with an Arrow schema, coalescing small output batches."""
    return rows.mapInArrow(
        lambda batches: coalesce_batches(function(batches)), from_arrow_schema(schema)
    )


def map_groups(
    rows: DataFrame, key: str, function: Callable, schema: pa.Schema, min_rows: int = 1
) -> DataFrame:
    """Repartition by ``key`` and apply ``function`` to each group. The caller must bound the group size.

    Unlike ``applyInArrow``, this transfers many small groups in one batch. With ``min_rows``, each call receives as
    many whole groups as are needed to reach that row count.
    """
    partitioned = rows.repartition(key).sortWithinPartitions(key)
    return map_batches(
        partitioned,
        lambda batches: map(function, rebatch_by_group(batches, key, min_rows)),
        schema,
    )
