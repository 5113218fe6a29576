"""Replay archived rows through a stream to rebuild its tables or test it."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from formcast.schemas import TableSpec
from formcast.streaming.runner import Runner

DELIVERIES = 3


def replay(
    runner: Runner,
    archives: Mapping[TableSpec, DataFrame],
    start_stream: Callable[[Runner], StreamingQuery],
    num_deliveries: int = DELIVERIES,
) -> None:
    """Write the archives to the landing zone in several deliveries, restarting from the checkpoint for each.

    Feeds are delivered in ``seq`` order, and table rows in arbitrary order.
    """
    delivery_columns = {
        spec: _delivery_number(spec, df, num_deliveries)
        for spec, df in archives.items()
    }
    for index in range(num_deliveries):
        for spec, df in archives.items():
            runner.landing.deliver(spec, df.filter(delivery_columns[spec] == index))
        start_stream(runner).awaitTermination()


def _delivery_number(spec: TableSpec, df: DataFrame, num_deliveries: int) -> Column:
    if "seq" not in spec.types:
        return pmod(xxhash64(*spec.key), lit(num_deliveries))
    boundaries = df.approxQuantile(
        "seq", [index / num_deliveries for index in range(1, num_deliveries)], 0.01
    )
    return sum(((col("seq") > boundary).cast("int") for boundary in boundaries), lit(0))
