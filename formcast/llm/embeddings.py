"""Group near-duplicate vectors using random-hyperplane LSH (Charikar, 2002) and exact cosine similarity."""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    first,
    hypot,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
    zip_with,
)

from formcast.llm.components import (
    connected_components,
    assign_component_ids,
    union_find,
)
from formcast.llm.frames import map_batches, map_groups, stored
from formcast.llm.tiles import (
    build_block_tiles,
    build_covering_tiles,
    build_pair_mask,
    find_candidate_buckets,
)
from formcast.operators.keyed import prepare_lookup_join

_SIGNATURE_SCHEMA = pa.schema(
    {"node": pa.int64(), "width": pa.int32(), "signs": pa.list_(pa.int64())}
)
_LINK_SCHEMA = pa.schema({"node": pa.int64(), "root": pa.int64(), "links": pa.int64()})
_BATCH_ROWS = 512
_ROWS_PER_MATMUL = 192
_ROUNDING_MARGIN = 1e-9


class HyperplaneLSH:
    """Random-hyperplane hash tables sized for ``count`` vectors.

    Each table has enough hyperplanes that unrelated vectors rarely collide, and there are enough tables that a pair
    exactly at ``threshold`` collides in at least one with probability ``recall``, regardless of dataset size.
    """

    def __init__(self, count: int, threshold: float, recall: float, seed: int):
        self.bits = count.bit_length() + 4
        collision_prob = (1 - math.acos(threshold) / math.pi) ** self.bits
        self.tables = math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
        self._seed, self._planes = seed, np.empty((0, 0))

    def signs(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return one integer signature per unit vector and hash table.

        Vectors and hyperplanes are quantised to integers, so all tasks compute identical signatures.
        """
        if len(self._planes) != unit_vectors.shape[1]:
            shape = unit_vectors.shape[1], self.tables * self.bits
            self._planes = np.rint(
                1024 * np.random.default_rng(self._seed).standard_normal(shape)
            )
        sign_bits = np.rint(unit_vectors * 2**20) @ self._planes > 0
        return sign_bits.reshape(len(unit_vectors), self.tables, self.bits) @ (
            1 << np.arange(self.bits)
        )


def group_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    tile_size: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Link vectors with double-precision cosine similarity of at least ``threshold`` and group them into components.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of other rows directly linked), ``component_id``
    (minimum id in the connected component) and ``kept``. Pairs below the threshold are never linked. A pair exactly at
    the threshold is found with probability ``recall``, and more similar pairs almost always. Links are counted and
    contracted to stars locally, so pairs are never shuffled. ``tile_size`` bounds the vectors a task compares at once.

    An ``embedding`` that is null, empty or all zeros, or has a null or non-finite element, is never linked, nor are
    vectors of different dimensions. Rows with duplicate ids are treated as separate vectors. A row with a null id is
    linked normally, but never supplies the ``component_id`` and has ``kept`` set to false. Other columns are dropped.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie strictly between 0 and 1")
    rows = embeddings.select(
        "vec_id",
        col("embedding").alias("vector"),
        monotonically_increasing_id().alias("row"),
    )
    rows = stored(
        rows.withColumn("digest", arrow_udf(_hash_vectors, "binary")("vector")),
        "vectors",
    )
    valid_rows = rows.filter("digest IS NOT NULL")
    nodes = valid_rows.groupBy("digest").agg(
        F.min("row").alias("node"),
        F.count("*").alias("copies"),
        first("vector").alias("vector"),
    )
    nodes = stored(nodes, "distinct-vectors")

    hasher = HyperplaneLSH(nodes.count(), threshold, recall, seed)
    signatures = map_batches(
        nodes.select("node", "vector"),
        lambda batches: _compute_signatures(batches, hasher),
        _SIGNATURE_SCHEMA,
    )
    bucket_members = signatures.select(
        "node", "width", posexplode("signs").alias("band", "signs")
    )
    bucket_members = bucket_members.selectExpr(
        "node", "band", "xxhash64(width, band, signs) AS bucket", "1 AS weight"
    )
    candidate_buckets = stored(find_candidate_buckets(bucket_members), "buckets")

    oversized_buckets = candidate_buckets.filter(col("load") > tile_size)
    labelled = stored(
        _label_cliques(nodes.drop("digest"), oversized_buckets, threshold), "cliques"
    )
    tiles = build_block_tiles(
        candidate_buckets.filter(col("load") <= tile_size), tile_size
    )
    tiles = tiles.union(
        build_covering_tiles(
            oversized_buckets.join(labelled.select("node", "label"), "node"), tile_size
        )
    )

    def verify_tiles(tile_batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.concat_batches(
            [
                _verify_candidates(dim_batch, hasher, threshold)
                for dim_batch in _split_by_dimension(tile_batch)
            ]
        )

    edges = map_groups(
        tiles.join(labelled, "node"),
        "tile",
        verify_tiles,
        _LINK_SCHEMA,
        min_rows=_ROWS_PER_MATMUL,
    )

    cliques = labelled.groupBy("label").agg(
        F.min("node").alias("root"), (F.sum("copies") - 1).alias("links")
    )
    clique_edges = labelled.join(prepare_lookup_join(cliques), "label").select(
        "node", "root", "links"
    )
    edges = stored(
        edges.union(clique_edges)
        .groupBy("node", "root")
        .agg(F.sum("links").alias("links")),
        "links",
    )

    link_counts = edges.groupBy("node").agg(F.sum("links").alias("n_links"))
    with_link_counts = valid_rows.join(
        prepare_lookup_join(nodes.select("digest", "node").join(link_counts, "node")),
        "digest",
    )
    invalid_rows = rows.filter("digest IS NULL").select("vec_id", "row", lit(0))
    components = connected_components(edges.filter("node != root"))
    result = assign_component_ids(
        with_link_counts.select("vec_id", "node", "n_links").union(invalid_rows),
        components,
        "vec_id",
    )
    return result.select("vec_id", "n_links", "component_id", "kept")


def _label_cliques(
    nodes: DataFrame, oversized_buckets: DataFrame, threshold: float
) -> DataFrame:
    """Add a ``label`` column such that nodes with the same label form a clique.

    Members of oversized buckets are grouped by their minimum hub. Vectors within half the threshold angle of the
    group's centroid are within the full angle of each other, so a large group of near-duplicates needs no pairwise
    comparisons.
    """
    members = nodes.join(
        oversized_buckets.groupBy("node").agg(F.min("hub").alias("hub")), "node"
    )
    members = members.select(
        "node", "hub", _l2_normalize(col("vector").cast("array<double>")).alias("unit")
    )
    dim_sums = (
        members.select("hub", posexplode("unit"))
        .groupBy("hub", "pos")
        .agg(F.sum("col").alias("total"))
    )
    sum_vector = sort_array(collect_list(struct("pos", "total")))["total"]
    centroids = (
        dim_sums.groupBy("hub")
        .agg(sum_vector.alias("totals"))
        .select("hub", _l2_normalize(col("totals")).alias("centre"))
    )

    cosine = aggregate(
        zip_with("unit", "centre", lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )
    is_near_centroid = cosine >= math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN
    # A hub may fall outside its own clique, so use a negative label that cannot collide with a node id.
    labels = (
        members.join(prepare_lookup_join(centroids), "hub")
        .filter(is_near_centroid)
        .selectExpr("node", "-1 - hub AS label")
    )
    return nodes.join(labels, "node", "left").withColumn(
        "label", coalesce("label", "node")
    )


def _l2_normalize(vector: Column) -> Column:
    def scale(norm: Column) -> Column:
        return transform(vector, lambda value: try_divide(value, norm))

    return aggregate(vector, lit(0.0), lambda norm, value: hypot(norm, value), scale)


def _hash_vectors(vectors: pa.Array) -> pa.Array:
    """Return the SHA-256 digest of each finite, non-zero vector, and null for all others."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.split(
        values, np.cumsum(vectors.value_lengths().fill_null(0).to_numpy())[:-1]
    )
    return pa.array(
        [
            sha256(row).digest() if row.any() and np.isfinite(row).all() else None
            for row in rows
        ],
        "binary",
    )


def _to_scaled_matrix(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Stack vectors of the same dimension into a scaled matrix and return it with its row norms.

    Each row is scaled by a power of two, which is exact and prevents overflow.
    """
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def _split_by_dimension(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split ``batch`` into one batch per vector dimension."""
    dims = batch["vector"].value_lengths().to_numpy()
    return (batch.filter(dims == dim) for dim in np.unique(dims))


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], hasher: HyperplaneLSH
) -> Iterator[pa.RecordBatch]:
    for dim_batch in (
        dim_batch for batch in batches for dim_batch in _split_by_dimension(batch)
    ):
        for start in range(0, len(dim_batch), _BATCH_ROWS):
            chunk = dim_batch[start : start + _BATCH_ROWS]
            signatures = hasher.signs(np.divide(*_to_scaled_matrix(chunk["vector"])))
            signatures = pa.ListArray.from_arrays(
                hasher.tables * np.arange(len(chunk) + 1), signatures.ravel()
            )
            yield pa.record_batch(
                [chunk["node"], chunk["vector"].value_lengths(), signatures],
                _SIGNATURE_SCHEMA,
            )


def _verify_candidates(
    tiles: pa.RecordBatch, hasher: HyperplaneLSH, threshold: float
) -> pa.RecordBatch:
    """Verify candidate pairs, returning each linked node's root (minimum reachable node) and linked row count per tile.

    Most tiles have two or three members, so many are batched into one matrix multiplication. A pair is counted only
    in the first hash table where it collides, and pairs within the same clique are skipped.
    """
    tiles = tiles.sort_by([("tile", "ascending"), ("node", "ascending")])
    nodes, labels, copies, bands = (
        tiles[name].to_numpy() for name in ("node", "label", "copies", "band")
    )
    matrix, norms = _to_scaled_matrix(tiles["vector"])
    left, right, pair_mask = build_pair_mask(tiles)
    pair_mask &= labels[left, None] != labels[right]
    src, dst = np.nonzero(
        pair_mask
        & (matrix[left] @ matrix[right].T / (norms[left] * norms[right].T) >= threshold)
    )
    src, dst = left[src], right[dst]

    matched_idx = np.flatnonzero(np.bincount(np.concatenate([src, dst])))
    signatures = np.zeros((hasher.tables, len(tiles)), np.int64)
    signatures[:, matched_idx] = hasher.signs(
        matrix[matched_idx] / norms[matched_idx]
    ).T
    for band, band_signatures in enumerate(
        signatures[: bands[matched_idx].max(initial=0)]
    ):
        is_new = (bands[src] <= band) | (band_signatures[src] != band_signatures[dst])
        src, dst = src[is_new], dst[is_new]

    link_counts = np.bincount(src, copies[dst], len(tiles)) + np.bincount(
        dst, copies[src], len(tiles)
    )
    roots = np.arange(len(tiles))
    linked_idx = np.flatnonzero(link_counts)
    children, child_roots = union_find(src, dst)
    roots[children] = child_roots
    return pa.record_batch(
        [
            nodes[linked_idx],
            nodes[roots[linked_idx]],
            link_counts[linked_idx].astype(np.int64),
        ],
        _LINK_SCHEMA,
    )
