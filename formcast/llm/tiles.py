"""Split hash buckets of any size into tiles: bounded groups of members that a single task compares pairwise."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    md5,
    pmod,
    sequence,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from formcast.operators.keyed import prepare_lookup_join


def find_candidate_buckets(members: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Filter ``members`` (``band``, ``bucket``, ``node``, ``weight``) to buckets with more than one row.

    Adds the bucket's total weight as ``load``, its minimum node as ``hub``, and any ``extra_aggs``.
    """
    bucket_stats = members.groupBy("bucket").agg(
        F.sum("weight").alias("load"),
        F.min("node").alias("hub"),
        F.count("*").alias("size"),
        *extra_aggs,
    )
    return members.join(
        prepare_lookup_join(bucket_stats.filter("size > 1").drop("size")), "bucket"
    )


def build_block_tiles(candidates: DataFrame, tile_load: int) -> DataFrame:
    """Build one tile per bucket, splitting those above ``tile_load`` into blocks of roughly that load.

    Every block includes the bucket's hub.
    """
    num_blocks = ceil(col("load") / tile_load)
    block_ids = when(col("node") == col("hub"), _index_sequence(num_blocks)).otherwise(
        array(_hash_to_block(num_blocks))
    )
    return _deduplicate_tiles(
        candidates.withColumn("cell", explode(block_ids)).withColumn("side", lit(0))
    )


def build_covering_tiles(labelled_members: DataFrame, tile_load: int) -> DataFrame:
    """Build tiles that cover each pair in a bucket exactly once, except pairs within its highest-load ``label``.

    A label identifies nodes already known to be in the same cluster. Each bucket is split into blocks and each pair
    of blocks forms a tile, so the cost is linear in the size of a large duplicate cluster and quadratic only in the
    number of members outside it.
    """
    label_loads = labelled_members.groupBy("bucket", "label").agg(
        F.sum("weight").alias("load")
    )
    bucket_stats = label_loads.groupBy("bucket").agg(
        expr("max(struct(load, label)) AS settled"), F.sum("load").alias("load")
    )
    members = (
        labelled_members.drop("load")
        .join(prepare_lookup_join(bucket_stats), "bucket")
        .filter("settled.load < load")
    )

    num_other_blocks = ceil((col("load") - col("settled.load")) / tile_load)
    num_dominant_blocks = ceil(col("settled.load") / tile_load)
    is_dominant = expr("label = settled.label")
    block = when(
        is_dominant, num_other_blocks + _hash_to_block(num_dominant_blocks)
    ).otherwise(_hash_to_block(num_other_blocks))
    partner_blocks = _index_sequence(
        when(is_dominant, num_other_blocks).otherwise(
            num_other_blocks + num_dominant_blocks
        )
    )
    block_pairs = members.select(
        "band",
        "bucket",
        "node",
        block.alias("block"),
        explode(partner_blocks).alias("partner"),
    )
    cell = struct(least("block", "partner"), greatest("block", "partner"))
    return _deduplicate_tiles(
        block_pairs.withColumns(
            {"cell": cell, "side": expr("int(sign(block - partner))")}
        )
    )


def split_tile_sides(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's left and right sides. A block paired with itself appears on both."""
    side = tile["side"].to_numpy()
    return np.flatnonzero(side <= 0), np.flatnonzero(side >= 0)


def build_pair_mask(tiles: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``split_tile_sides`` for a small batch of tiles, and a mask that selects each within-tile pair once."""
    (left, right), tile_ids = (
        split_tile_sides(tiles),
        tiles["tile"].dictionary_encode().indices.to_numpy(),
    )
    is_two_sided = tiles["side"].to_numpy()[left, None] != 0
    return (
        left,
        right,
        (tile_ids[left, None] == tile_ids[right])
        & (is_two_sided | (left[:, None] < right)),
    )


def _index_sequence(count: Column) -> Column:
    return sequence(lit(0).cast("long"), count - 1)


def _hash_to_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("node", "bucket"), num_blocks)


def _deduplicate_tiles(cells: DataFrame) -> DataFrame:
    """Deduplicate tiles by their members, keeping the lowest band. Returns ``tile``, ``band``, ``node`` and ``side``."""
    members = sort_array(collect_list(struct("node", "side")))
    tiles = cells.groupBy("band", "bucket", "cell").agg(members.alias("members"))
    tiles = tiles.groupBy("members").agg(F.min("band").alias("band"))
    return tiles.select(
        unhex(md5(col("members").cast("string"))).alias("tile"),
        "band",
        inline("members"),
    )
