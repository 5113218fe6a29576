"""Exact, skew-tolerant window operations over groups of any size.

A plain ``Window.partitionBy(entity)`` sends an entity's entire history to one task, and a single hot key, such as
the id shared by all guest players, can account for a third of a table. ``Timeline`` splits such a history
into segments that are processed in parallel:

1. A small sample determines evenly spaced cut points in each large group. Small groups are not split.
2. Each row is assigned to a segment by a binary search of the cut points.
3. Rows that a window frame may need from across a cut point are replicated in the same pass, and the copies are
   dropped once the window has been computed. The sample bounds the overlap: ten sampled rows span at least ten rows.

Sampling affects only the partitioning. Every row is processed, and results do not depend on the sample.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Callable, Sequence
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    from_json,
    get,
    lead,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

MIN_SEGMENT_ROWS_SETTING = "spark.formcast.minSegmentRows"
DEFAULT_MIN_SEGMENT_ROWS = 2048
MAX_COLLECTED_BLOCKS = 1_000_000

# Together these bound the cut point count and sample size by the number of shuffle partitions, not by data volume.
_SEGMENTS_PER_PARTITION = 4
_SAMPLES_PER_SEGMENT = 32

_SEGMENT = "_segment"


class Timeline:
    """Rows grouped by ``entity`` and sorted by ``order``, with large groups split into segments.

    These columns must not be null, and the last ``order`` column must be unique within an entity.
    ``row_bound`` is an upper bound on the number of rows, for callers that can compute one more cheaply than
    ``rows.count()``.
    """

    def __init__(
        self,
        rows: DataFrame,
        entity: Sequence[str],
        order: Sequence[str],
        row_bound: int | None = None,
    ):
        self._rows = rows
        self._entity = list(entity)
        self._order = list(order)
        self._block = [*entity, _SEGMENT]
        self._row_bound = rows.count() if row_bound is None else row_bound

    @cached_property
    def cuts(self) -> list[Row]:
        return [cut_point for _, cut_point, _ in self._find_cuts(0, 0)]

    def with_window(
        self,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
        *,
        before: int = 0,
        after: int = 0,
    ) -> DataFrame:
        """Add window columns whose frames span at most ``before`` preceding and ``after`` following rows."""
        overlap_ranges = self._find_cuts(before, after)
        if not overlap_ranges:
            return self._rows.withColumns(
                build_columns(Window.partitionBy(*self._entity).orderBy(*self._order))
            )

        # All rows between two adjacent boundaries belong to one segment and are replicated to the same segments.
        boundaries = sorted(
            {boundary for overlap_range in overlap_ranges for boundary in overlap_range}
        )

        def lookup_segment(segment_bounds: Sequence[Row]) -> Column:
            segment_ids = [
                0,
                *(bisect_right(segment_bounds, boundary) for boundary in boundaries),
            ]
            return get(
                from_json(lit(json.dumps(segment_ids)), "array<int>"), col(_SEGMENT)
            )

        last_segment, owner_segment, first_segment = map(
            lookup_segment, zip(*overlap_ranges)
        )
        replicated = (
            self._located(boundaries)
            .withColumn("_own", owner_segment)
            .withColumn(_SEGMENT, explode(sequence(first_segment, last_segment)))
        )
        # Repartition explicitly, or Spark would reuse an existing partitioning by entity and colocate the segments.
        windowed = replicated.repartition(*self._block).withColumns(
            build_columns(self._within_block())
        )
        return windowed.filter(col(_SEGMENT) == col("_own")).drop("_own", _SEGMENT)

    def with_row_number(self, output_col: str) -> DataFrame:
        """Number all rows from 1, by entity and then by order. Intended for low-cardinality entities such as dates."""
        return number_rows(
            self._located(self.cuts), self._block, self._order, output_col
        ).drop(_SEGMENT)

    def middle_rows(self) -> DataFrame:
        """Return the one or two median rows per entity, shuffling only the segments that contain them.

        Intended for low-cardinality entities.
        """
        segmented = self._located(self.cuts)
        entity_window = Window.partitionBy(*self._entity)
        blocks = segmented.groupBy(*self._block).agg(count("*").alias("_size"))
        blocks = blocks.withColumns(
            {
                "_before": F.sum("_size").over(entity_window.orderBy(_SEGMENT))
                - col("_size"),
                "_middle": (F.sum("_size").over(entity_window) + 1) / 2,
            }
        )
        median_blocks = _collect_blocks(
            blocks.filter("_middle > _before AND _middle < _before + _size + 1")
        )
        return (
            segmented.join(
                broadcast(segmented.sparkSession.createDataFrame(median_blocks)),
                self._block,
            )
            .withColumn("_place", F.row_number().over(self._within_block()))
            .filter("abs(_before + _place - _middle) < 1")
            .select(*self._rows.columns)
        )

    def _located(self, cut_points: Sequence[Row]) -> DataFrame:
        """Add a ``_segment`` number that increments at each of ``cut_points`` in an entity's history.

        Each step of the binary search is a projection that contains only its candidate cut points and appends one
        bit to the number. Unlike a higher-order function, this stays within whole-stage codegen.
        """
        rows = self._rows.withColumn(_SEGMENT, lit(0))
        sort_cols = self._entity + self._order
        sort_key = struct(*sort_cols)
        segment = col(_SEGMENT)
        is_skewed = self._is_long(cut_points)
        cut_points_type = ArrayType(self._rows.select(*sort_cols).schema)
        for bit in reversed(range(len(cut_points).bit_length())):
            candidates = [
                cut_point.asDict()
                for cut_point in cut_points[2**bit - 1 :: 2 ** (bit + 1)]
            ]
            cut_point = get(
                from_json(lit(json.dumps(candidates, default=str)), cut_points_type),
                segment,
            )
            rows = rows.withColumn(
                _SEGMENT,
                segment * 2 + when(is_skewed & (cut_point <= sort_key), 1).otherwise(0),
            )
        return rows

    def _find_cuts(self, before: int, after: int) -> list[Row]:
        """Return evenly spaced cut points as (overlap start, cut point, overlap end) rows.

        Each overlap extends ``before`` sampled rows back and ``after`` sampled rows ahead. Wide frames space the
        cut points further apart, so that a row is replicated at most once on average.
        """
        conf = self._rows.sparkSession.conf
        row_bound = self._row_bound
        rows_per_segment = max(
            int(conf.get(MIN_SEGMENT_ROWS_SETTING, str(DEFAULT_MIN_SEGMENT_ROWS))),
            row_bound
            // (
                _SEGMENTS_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions"))
            ),
        )
        if row_bound <= rows_per_segment:
            return []
        # Unlike ``sample``, a hash-based filter is pushed down below the upstream joins.
        is_sampled = (
            xxhash64(*self._entity, self._order[-1])
            % max(1, rows_per_segment // _SAMPLES_PER_SEGMENT)
            == 0
        )
        sample = self._rows.select(*self._entity, *self._order).filter(is_sampled)
        window = Window.partitionBy(*self._entity).orderBy(*self._order)
        sort_key = struct(*sample.columns)
        boundary_exprs = [
            lead(sort_key, offset).over(window) for offset in (-before, 0, after)
        ]
        candidates = sample.select(F.row_number().over(window), *boundary_exprs).toDF(
            "place", "early", "cut", "late"
        )
        cut_points = candidates.filter(
            f"place % {max(_SAMPLES_PER_SEGMENT, before + after + 1)} = 0 AND late IS NOT NULL"
        )
        return sorted(cut_points.drop("place").collect())

    def _is_long(self, cut_points: Sequence[Row]) -> Column:
        """Return a predicate for entities with cut points. It also matches others that share their first column."""
        leading_field = self._rows.schema[self._entity[0]]
        hot_keys = sorted({str(cut_point[0]) for cut_point in cut_points})
        return col(leading_field.name).isin(
            [lit(value).cast(leading_field.dataType) for value in hot_keys]
        )

    def _within_block(self) -> WindowSpec:
        return Window.partitionBy(*self._block).orderBy(*self._order)


def number_rows(
    rows: DataFrame, block_cols: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Assign global row numbers from 1 by ``block_cols`` and then ``order``, sorting each block independently.

    Only the row count of each block is collected to the driver, to compute its starting offset.
    """
    block_sizes = _collect_blocks(rows.groupBy(*block_cols).count())
    preceding_counts = pc.subtract(
        pc.cumulative_sum(block_sizes["count"]), block_sizes["count"]
    )
    offsets = rows.sparkSession.createDataFrame(
        block_sizes.select(list(block_cols)).append_column("_before", preceding_counts)
    )
    row_number = F.row_number().over(Window.partitionBy(*block_cols).orderBy(*order))
    return (
        rows.join(broadcast(offsets), list(block_cols))
        .withColumn(output_col, col("_before") + row_number)
        .drop("_before")
    )


def _collect_blocks(blocks: DataFrame) -> pa.Table:
    """Collect one row per block into a sorted Arrow table. Raise ``ValueError`` if it is too large to broadcast."""
    collected = (
        blocks.orderBy(*blocks.columns).limit(MAX_COLLECTED_BLOCKS + 1).toArrow()
    )
    if len(collected) > MAX_COLLECTED_BLOCKS:
        raise ValueError(
            f"the rows form more than {MAX_COLLECTED_BLOCKS} blocks; group them more coarsely"
        )
    return collected
