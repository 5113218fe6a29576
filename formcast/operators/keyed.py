"""Deduplicate, validate and look up rows by key.

Per-key selection runs map-side within each input partition first, so even a skewed key with a third of all rows
sends only a few of them through the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, max_by, min_by, struct

from formcast.operators.bloom import MAX_FILTER_VALUES, build_bloom_filter

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
MAX_BROADCAST_KEYS = 200_000
_BYTES_PER_HASH_ENTRY = 48
_MAX_LISTED_VALUES = 32


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def prepare_lookup_join(rows: DataFrame) -> DataFrame:
    """Rebalance the result of an aggregate or join for use as the lookup side of a potentially skewed join.

    Adaptive query execution splits skewed partitions only if both sides are shuffled for that specific join.
    Rebalancing prevents Spark from reusing the upstream partitioning.
    """
    return rows.hint("rebalance")


def prepare_dimension_join(rows: DataFrame, count: int | None = None) -> DataFrame:
    """Hint a shuffle hash join if a dimension table (one row per key) has too many rows to broadcast.

    Spark decides based on file size, and ten compressed megabytes can hold millions of keys. This uses the row
    count instead, which is computed unless the caller provides ``count``.
    """
    is_large = (rows.count() if count is None else count) > MAX_BROADCAST_KEYS
    return rows.hint("shuffle_hash") if is_large else rows


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the minimum ``order`` for each key. Nulls sort before any value."""
    return _aggregate_and_unpack(
        rows, key, min_by(_pack_non_key_columns(rows, key), struct(*order))
    )


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the maximum ``order`` for each key. Nulls sort before any value."""
    return _aggregate_and_unpack(
        rows, key, max_by(_pack_non_key_columns(rows, key), struct(*order))
    )


def _pack_non_key_columns(rows: DataFrame, key: Sequence[str]) -> Column:
    return struct(*[name for name in rows.columns if name not in key])


def _aggregate_and_unpack(
    rows: DataFrame, key: Sequence[str], agg_expr: Column
) -> DataFrame:
    return rows.groupBy(*key).agg(agg_expr.alias("chosen")).select(*key, "chosen.*")


def top_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order``, numbered from 1 in ``rank_col``.

    Spark plans a filter on a row number as a ``WindowGroupLimit`` on both sides of the shuffle, so each input
    partition sends at most ``limit`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(f"{rank_col} <= {limit}")


def summarize_keys(
    rows: DataFrame, key: str, value_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return each key's ``row_count``, whether its rows ``agree`` on ``value_cols`` (null-safe), and one ``variant``."""
    value_struct = struct(*value_cols)
    return rows.groupBy(key).agg(
        F.count("*").alias("row_count"),
        (F.min(value_struct) == F.max(value_struct)).alias("agree"),
        F.min(value_struct).alias("variant"),
        *extra_aggs,
    )


def split_by_key_validity(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that satisfy a primary key constraint and those rejected with a ``reason``.

    Exact duplicates are deduplicated. Rows with a null key are rejected, as are all rows of a key with
    conflicting values.
    """
    key_summary = summarize_keys(
        rows, key, [name for name in rows.columns if name != key]
    )
    accepted = key_summary.filter(f"{key} IS NOT NULL AND agree").select(
        key, "variant.*"
    )
    rejected = rows.distinct().join(
        prepare_lookup_join(accepted.select(key)), key, "left_anti"
    )
    return accepted, rejected.withColumn(
        "reason", expr(f"if({key} IS NULL, 'null_key', 'conflicting')")
    )


class KeyFilter:
    """Pre-filter a large table by the distinct values of a batch's key column, without shuffling the table.

    Small key sets are pushed down to the scan as an ``IN`` list and larger ones as a min/max range, to skip files
    and pages. The keys are broadcast only if their size is at most ``max_bytes`` and their ``count`` is at most
    ``MAX_BROADCAST_KEYS``. Above that count, a Bloom filter of bounded size is used instead. False positives are
    possible, so ``narrow`` reduces the cost of a later join but never replaces it.
    """

    def __init__(
        self, batch: DataFrame, column: str, max_bytes: int = MAX_BROADCAST_BYTES
    ):
        self._column = column
        self._values = batch.select(column).dropna().distinct()
        min_key, max_key, count, size_bytes = self._values.selectExpr(
            f"string(min({column}))",
            f"string(max({column}))",
            "count(*)",
            f"coalesce(sum(octet_length(string({column})) + {_BYTES_PER_HASH_ENTRY}), 0)",
        ).first()
        self.count, self.is_empty = count, count == 0
        self._fits = size_bytes <= max_bytes and count <= MAX_BROADCAST_KEYS

        def to_literal(text: str) -> Column:
            return lit(text).cast(batch.schema[column].dataType)

        use_in_list = count <= _MAX_LISTED_VALUES and self._fits
        if use_in_list:
            key_rows = (
                self._values.selectExpr(f"string({column})").collect()
                if count > 2
                else [[min_key], [max_key]][:count]
            )
            self._condition = col(column).isin(
                [to_literal(text) for (text,) in key_rows]
            )
        else:
            self._condition = col(column).between(
                to_literal(min_key), to_literal(max_key)
            )
        self._is_broadcast = self._fits and not use_in_list

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Cheaply pre-filter ``rows`` by the batch's keys, keeping all matches and possibly some false positives."""
        filtered = rows.filter(self._condition)
        if MAX_BROADCAST_KEYS < self.count <= MAX_FILTER_VALUES:
            return filtered.filter(self._might_match)
        return (
            filtered.join(broadcast(self._values), self._column, "left_semi")
            if self._is_broadcast
            else filtered
        )

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return exactly the ``rows`` that match the batch, shuffling them only if the keys cannot be broadcast."""
        filtered = self.narrow(rows)
        keys = prepare_dimension_join(prepare_lookup_join(self._values), self.count)
        return (
            filtered if self._fits else filtered.join(keys, self._column, "left_semi")
        )

    @cached_property
    def _might_match(self) -> Column:
        return build_bloom_filter(self._values, self.count)(col(self._column))
