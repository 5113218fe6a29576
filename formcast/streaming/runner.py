"""Run a streaming query over landing folders, passing each micro-batch to a handler."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from formcast.schemas import TableSpec
from formcast.session import cached
from formcast.sources.landing import Landing, drop_corrupt_lines


@dataclass(frozen=True)
class MicroBatch:
    """The rows that arrived since the previous batch.

    ``label`` is stable across retries and unique to the batch, even if its batch ID is reused under a new
    checkpoint. ``tagged`` has a ``source`` column, plus the columns of every source prefixed with the source name.
    The columns are flat rather than nested because Spark does not compress cached structs.
    """

    label: str
    tagged: DataFrame

    def rows(self, spec: TableSpec) -> DataFrame:
        return drop_corrupt_lines(self.lines(spec))

    def lines(self, spec: TableSpec) -> DataFrame:
        """Return a source's rows including corrupt lines, in the same format as ``Landing.scan``."""
        prefix = _column_prefix(spec)
        columns = [
            f"{name} AS {name.removeprefix(prefix)}"
            for name in self.tagged.columns
            if name.startswith(prefix)
        ]
        return self.tagged.filter(f"source = '{spec.name}'").selectExpr(*columns)


@dataclass(frozen=True)
class Runner:
    """Starts streams with a given landing zone, checkpoint location and trigger interval.

    Without an ``interval``, such as ``"1 minute"``, the stream processes all available files and then stops.
    """

    landing: Landing
    checkpoint: str
    interval: str | None = None

    def start(
        self, sources: Sequence[TableSpec], handler: Callable[[MicroBatch], object]
    ) -> StreamingQuery:
        """Read all ``sources`` in one query, so they share a checkpoint and their tables have a single writer."""
        stream_df, *other_dfs = (
            _tag_with_source(self.landing.stream(spec), spec) for spec in sources
        )
        for other_df in other_dfs:
            stream_df = stream_df.unionByName(other_df, allowMissingColumns=True)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with cached(batch_df):
                handler(MicroBatch(f"{query_id}:{batch_id}", batch_df))

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(process_batch)
            .trigger(**trigger)
            .start(checkpointLocation=self.checkpoint)
        )


def _column_prefix(spec: TableSpec) -> str:
    return f"{spec.name}__"


def _tag_with_source(df: DataFrame, spec: TableSpec) -> DataFrame:
    return df.selectExpr(
        f"'{spec.name}' AS source",
        *[f"{name} AS {_column_prefix(spec)}{name}" for name in df.columns],
    )
