"""State tables for streaming jobs. Each micro-batch writes only its new or changed rows."""

from __future__ import annotations

import dataclasses
import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from formcast.operators.keyed import KeyFilter, last_per_key
from formcast.schemas import TableSpec
from formcast.sources.table import WriteResult
from formcast.sources.warehouse import Warehouse


class DeduplicationStore:
    """Stores the rows ingested by a stream, deduplicated by key and labelled with the batch that inserted them."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self._spec = spec
        self._table = warehouse.table(
            dataclasses.replace(spec, types={**spec.types, "batch": "string"})
        )

    def add(self, df: DataFrame, batch_label: str, key_filter: KeyFilter) -> DataFrame:
        """Insert unseen rows and return all stored rows with an ``is_new`` flag that is stable across batch replays."""
        self._table.merge_folders()
        key_columns = list(self._spec.key)
        # Repartition on the full key; the output of a join on part of the key would stay partitioned by that part.
        deduplicated_df = (
            df.select(*self._spec.columns)
            .repartition(*key_columns)
            .dropDuplicates(key_columns)
        )
        self._table.insert_new(
            deduplicated_df.withColumn("batch", lit(batch_label)), key_filter
        )
        return (
            self._table.read()
            .withColumn("is_new", col("batch") == batch_label)
            .drop("batch")
        )


class LiveTable:
    """A keyed table stored as a changelog, where the latest revision of each key is its current row.

    An upsert would rewrite the table for every micro-batch. Instead, each batch appends its changes, and
    similarly sized folders are compacted into one that retains the latest revision of each key.
    """

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self._spec = spec
        self._log = warehouse.table(
            dataclasses.replace(
                spec, types={**spec.types, "removed": "boolean", "revision": "bigint"}
            )
        )

    def exists(self) -> bool:
        return self._log.version().number > 0

    def create(self) -> LiveTable:
        self._log.create()
        return self

    def read(self, key_filter: KeyFilter | None = None) -> DataFrame:
        """Return the current rows. With a ``key_filter`` on a key column, return at least the matching rows."""
        latest_df = (
            self._newest(key_filter.narrow(self._log.read()))
            if key_filter
            else self._newest_of_all()
        )
        return latest_df.filter("NOT removed").select(*self._spec.columns)

    def has_applied(self, batch_label: str) -> bool:
        return self._log.version().tag == batch_label

    def apply(
        self, changes_df: DataFrame, batch_label: str | None = None, keep: str = "true"
    ) -> WriteResult:
        """Upsert each row of ``changes_df``, or delete its key if the row fails the ``keep`` predicate.

        ``changes_df`` must not contain duplicate keys.
        """
        self._log.merge_folders(math.inf, self._newest)
        log_df = changes_df.selectExpr(
            "*", f"NOT ({keep}) AS removed", f"{self._log.version().number} AS revision"
        )
        return self._log.append(log_df, batch_label)

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        return last_per_key(changes_df, self._spec.key, ["revision"])

    def _newest_of_all(self) -> DataFrame:
        """Return the latest revision per key. Last-batch rows are already current, so only their keys are shuffled."""
        version = self._log.require()
        changes_df = self._log.read(version)
        is_last_batch = col("revision") == version.number - 1
        last_batch_df = changes_df.filter(is_last_batch)
        unchanged_df = changes_df.filter(~is_last_batch).join(
            last_batch_df.hint("merge"), list(self._spec.key), "left_anti"
        )
        return last_batch_df.unionByName(self._newest(unchanged_df))
