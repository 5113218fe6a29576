"""Near-duplicate detection: SuperMinHash signatures (Ertl, 2017), LSH banding, exact verification and union-find."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    sha2,
    struct,
    unhex,
)

from formcast.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    split_batches,
)
from formcast.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    assign_component_ids,
    union_find,
)
from formcast.llm.frames import broadcast_if_small, map_batches, map_groups, stored
from formcast.llm.tiles import (
    build_block_tiles,
    build_covering_tiles,
    find_candidate_buckets,
    split_tile_sides,
)
from formcast.llm.words import (
    LOWERCASE_TABLE,
    GOLDEN_GAMMA,
    TokenizedTexts,
    mix64,
    window_hashes,
    window_ranks,
)

_SKETCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "digest": pa.binary(),
        "n_words": pa.int64(),
        "n_shingles": pa.int64(),
        "buckets": pa.list_(pa.int64()),
    }
)
_SHINGLE_NODE_SCHEMA = pa.schema({"shingle": pa.int64(), "node": pa.int64()})
_ORIGIN_BYTES = 64
_TEXTS_PER_TILE = 256
_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class MinHashSettings:
    """Settings for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.
    With 32 bands of 6 rows, the probability of missing a candidate pair is below 3e-7 at 85% similarity and below
    6e-5 at 80%. ``tile_words`` limits how much text a task compares at once and does not affect the result.
    """

    percent: int = 80
    shingle_words: int = 5
    bands: int = 32
    rows_per_band: int = 6
    tile_words: int = 1 << 17


def group_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Cluster near duplicates, returning only ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    ``component_id`` is the smallest id in the document's connected component. Texts are lower-cased (A-Z only) and
    split on ASCII whitespace. A text shorter than a shingle forms one shingle; a null text or one without words has
    none and never matches. Every match is verified on the full shingle sets, using actual words rather than hashes.
    Exact duplicates are compared once. Each row is a separate document, even if its id is duplicated. Rows with a null
    id match as usual, but never supply a component id and are not kept.
    """
    texts = docs.select(
        col("doc_id").cast("long"), unhex(sha2("text", 256)).alias("digest"), "text"
    )
    sketches = map_batches(
        texts, lambda batches: _compute_sketches(batches, settings), _SKETCH_SCHEMA
    )
    sketches = stored(
        sketches.withColumn("row", monotonically_increasing_id()), "sketches"
    )
    non_empty = sketches.filter("n_shingles > 0")
    nodes = stored(non_empty.groupBy("digest").agg(F.min("row").alias("node")), "texts")

    weight = least(
        greatest("n_words", lit(settings.tile_words // _TEXTS_PER_TILE)),
        lit(settings.tile_words),
    )
    representatives = non_empty.join(nodes.select("node"), col("row") == col("node"))
    banded = representatives.select(
        "node",
        "n_shingles",
        weight.alias("weight"),
        posexplode("buckets").alias("band", "bucket"),
    )
    candidate_buckets = stored(
        find_candidate_buckets(banded, F.min("n_shingles").alias("fewest_shingles")),
        "buckets",
    )

    # Include doc_id in the join key to avoid skew: exact duplicates share a digest and would land in one partition.
    join_key = struct("digest", "doc_id").alias("origin")
    candidate_keys = stored(
        non_empty.select(join_key, col("row").alias("node")).join(
            candidate_buckets, "node", "left_semi"
        ),
        "wanted",
    )
    candidate_texts = texts.select(join_key, "text").join(
        broadcast_if_small(candidate_keys, lit(_ORIGIN_BYTES)), "origin"
    )
    components = _cluster_candidates(
        candidate_buckets,
        stored(candidate_texts.select("node", "text").distinct(), "candidates"),
        settings,
    )

    doc_nodes = non_empty.join(nodes, "digest").select("doc_id", "n_shingles", "node")
    doc_nodes = doc_nodes.union(
        sketches.filter("n_shingles = 0").select("doc_id", "n_shingles", "row")
    )
    return assign_component_ids(doc_nodes, components, "doc_id").select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns.

    Rows with a null id are dropped. If several rows share a kept id, the one whose text sorts last is retained;
    only those rows go through the extra aggregation.
    """
    ids = (
        group_near_duplicates(docs, settings)
        .groupBy("doc_id")
        .agg(expr("any(kept) kept"), expr("count(*) rows"))
    )
    ids = stored(ids.filter("kept").drop("kept"), "kept")
    retained_docs = docs.select("doc_id", struct("*").alias("row")).join(
        broadcast_if_small(ids, lit(16)), "doc_id"
    )
    if ids.filter("rows > 1").isEmpty():
        return retained_docs.select("row.*")
    deduplicated = (
        retained_docs.filter("rows > 1")
        .groupBy("doc_id")
        .agg(max_by("row", struct("row.text")).alias("row"))
    )
    return (
        retained_docs.filter("rows = 1")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _cluster_candidates(
    candidate_buckets: DataFrame, candidates: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the connected components of all verified matches within buckets.

    An oversized bucket is first compared in blocks, which connects most of a near-duplicate cluster. A second pass
    compares only the members that are outside the bucket's main component, and could still match, with the rest.
    """

    def verify(tiles: DataFrame) -> DataFrame:
        return map_groups(
            tiles.join(candidates, "node"),
            "tile",
            lambda tile: _verify_candidates(tile, settings),
            EDGE_SCHEMA,
        )

    components = connected_components(
        verify(build_block_tiles(candidate_buckets, settings.tile_words))
    )
    oversized_buckets = candidate_buckets.filter(col("load") > settings.tile_words)
    if oversized_buckets.isEmpty():
        return components
    with_roots = _prune_candidates(oversized_buckets, candidates, settings).join(
        components, "node", "left"
    )
    labelled = stored(
        with_roots.withColumn("label", coalesce("root", "node")), "crowded"
    )
    return connected_components(
        components.union(verify(build_covering_tiles(labelled, settings.tile_words)))
    )


def _prune_candidates(
    oversized_buckets: DataFrame, candidates: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Drop members of oversized buckets that have too many unique shingles to reach the similarity threshold.

    A shingle is unique if no other text in an oversized bucket has it, so it adds to every union and to no intersection.
    In linear time, this removes heavily edited copies and texts that collide only because they share a passage.
    """

    def emit_shingle_nodes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            shingles, sizes = _shingle_sets(
                TokenizedTexts(batch["text"], LOWERCASE_TABLE), settings.shingle_words
            )
            distinct_shingles, first_indices, doc_freqs = np.unique(
                shingles, return_index=True, return_counts=True
            )
            node_if_unique = pa.array(
                np.repeat(batch["node"].to_numpy(), sizes)[first_indices],
                mask=doc_freqs > 1,
            )
            yield pa.record_batch(
                [distinct_shingles.view(np.int64), node_if_unique], _SHINGLE_NODE_SCHEMA
            )

    shingle_nodes = map_batches(
        candidates.join(oversized_buckets, "node", "left_semi"),
        emit_shingle_nodes,
        _SHINGLE_NODE_SCHEMA,
    )
    unique_shingle_nodes = shingle_nodes.groupBy("shingle").agg(
        expr("if(count(*) = 1, min(node), NULL) AS node")
    )
    members = oversized_buckets.join(
        unique_shingle_nodes.groupBy("node").agg(count("*").alias("own")),
        "node",
        "left",
    ).fillna({"own": 0})
    return members.filter(
        f"100 * (n_shingles - own) >= {settings.percent} * greatest(n_shingles, fewest_shingles + own)"
    )


def _shingle_starts(
    words: TokenizedTexts, text_offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle start positions and per-text shingle counts, for padded texts starting at ``text_offsets``."""
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return concat_ranges(text_offsets, counts), counts


def _shingle_sets(words: TokenizedTexts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated, and the size of each set."""
    hashes, text_offsets = words.padded(words.hashes(), width - 1)
    starts, counts = _shingle_starts(words, text_offsets, width)
    shingles = window_hashes(hashes, width)[starts]
    text_indices = np.repeat(np.arange(len(counts)), counts)
    for start, stop in pairwise(lengths_to_offsets(counts).tolist()):
        shingles[start:stop].sort()
    distinct_indices = run_starts(text_indices, shingles)
    return shingles[distinct_indices], np.bincount(
        text_indices[distinct_indices], minlength=len(counts)
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], settings: MinHashSettings
) -> Iterator[pa.RecordBatch]:
    rows_per_band = settings.rows_per_band
    for batch in split_batches(batches, "text", 1 << 18):
        words = TokenizedTexts(batch["text"], LOWERCASE_TABLE)
        shingles, sizes = _shingle_sets(words, settings.shingle_words)
        signatures = super_minhash(shingles, sizes, settings.bands * rows_per_band)
        band_hashes = window_hashes(signatures.ravel(), rows_per_band)[
            ::rows_per_band
        ].reshape(len(batch), settings.bands)
        buckets = (
            mix64(band_hashes + np.arange(settings.bands, dtype=np.uint64))
            .view(np.int64)
            .ravel()
        )
        buckets = pa.ListArray.from_arrays(
            settings.bands * np.arange(len(batch) + 1), buckets
        )
        yield pa.record_batch(
            [batch["doc_id"], batch["digest"], words.counts, sizes, buckets],
            _SKETCH_SCHEMA,
        )


def super_minhash(
    elements: np.ndarray, sizes: np.ndarray, num_slots: int
) -> np.ndarray:
    """Compute a signature of ``num_slots`` values per set. ``elements`` holds the sets' concatenated 64-bit hashes.

    Each element seeds its own permutation of the slots and generates the fixed-point value ``rank + fraction`` for the
    slot at each rank. Each slot keeps its minimum. Because an element's ranks are distinct, it is less likely to supply
    many minima than with independent hashes, which lowers the variance. A set finishes at the first rank that leaves
    no slot empty.
    """
    empty = np.iinfo(np.uint64).max
    signatures = np.full((len(sizes), num_slots), empty)
    active_sets = np.flatnonzero(sizes)
    permutations = None
    for rank in range(num_slots):
        random_bits = mix64(elements := elements + GOLDEN_GAMMA)
        swap_positions = rank + (
            ((random_bits & 0xFFFFFF) * (num_slots - rank)) >> 24
        ).view(np.int64)
        if rank:
            # Run one Fisher-Yates step per element. Each column of ``permutations`` is one element's current permutation.
            swap_indices = swap_positions * permutations.shape[1] + columns
            target_slots = permutations.take(swap_indices)
            permutations.put(swap_indices, permutations[rank].take(columns))
        else:
            target_slots = swap_positions
        flat_indices = (
            np.repeat(active_sets * num_slots, sizes[active_sets]) + target_slots
        )
        np.minimum.at(
            signatures.ravel(),
            flat_indices,
            (random_bits >> 24) | np.uint64(rank << 40),
        )

        has_empty_slots = signatures[active_sets].max(axis=1) == empty
        element_mask = np.repeat(has_empty_slots, sizes[active_sets])
        active_sets = active_sets[has_empty_slots]
        elements = elements[element_mask]
        if not len(active_sets):
            break
        if rank:
            columns = columns[element_mask]
        else:
            columns = np.arange(len(elements))
            permutations = np.empty(
                (num_slots, len(elements)), np.min_scalar_type(num_slots)
            )
            permutations[:] = np.arange(num_slots, dtype=permutations.dtype)[:, None]
            permutations[swap_positions[element_mask], columns] = 0
    return signatures


def _verify_candidates(
    tile: pa.RecordBatch, settings: MinHashSettings
) -> pa.RecordBatch:
    """Check exact Jaccard similarity within a tile using a matrix product, and reduce matches to node-root edges."""
    words = TokenizedTexts(tile["text"], LOWERCASE_TABLE)
    word_ids, text_offsets = words.padded(words.ids(), settings.shingle_words - 1)
    starts, counts = _shingle_starts(words, text_offsets, settings.shingle_words)
    text_indices = np.repeat(np.arange(len(tile)), counts)
    shingle_text_keys = np.sort(
        window_ranks(word_ids, starts, settings.shingle_words) * len(tile)
        + text_indices
    )
    shingles, text_indices = np.divmod(
        shingle_text_keys[run_starts(shingle_text_keys)], len(tile)
    )
    sizes = np.bincount(text_indices, minlength=len(tile))

    is_shared = np.bincount(shingles) > 1
    columns = (np.cumsum(is_shared) - 1)[shingles[is_shared[shingles]]]
    text_indices = text_indices[is_shared[shingles]]
    left, right = split_tile_sides(tile)
    intersections = np.zeros((len(left), len(right)), np.int64)
    chunk_size = _MATRIX_CELLS // len(tile)
    for start, stop in pairwise(
        [*run_starts(columns // chunk_size).tolist(), len(columns)]
    ):
        incidence = np.zeros(
            (len(tile), columns[stop - 1] - columns[start] + 1), np.float32
        )
        incidence[text_indices[start:stop], columns[start:stop] - columns[start]] = 1
        intersections += (incidence[left] @ incidence[right].T).astype(np.int64)

    left_matches, right_matches = np.nonzero(
        100 * intersections
        >= settings.percent * (sizes[left, None] + sizes[right] - intersections)
    )
    nodes = tile["node"].to_numpy()
    return pa.record_batch(
        list(union_find(nodes[left[left_matches]], nodes[right[right_matches]])),
        EDGE_SCHEMA,
    )
