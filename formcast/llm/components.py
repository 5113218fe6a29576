"""Distributed connected components for graphs that need not fit on a single machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, lit

from formcast.llm.batches import coalesce_batches
from formcast.llm.frames import map_batches, stored
from formcast.operators.keyed import prepare_lookup_join

EDGE_SCHEMA = pa.schema({"node": pa.int64(), "root": pa.int64()})
_EDGE_BATCH_BYTES = 8 << 20


def union_find(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Contract each component to a star rooted at its minimum node. Return the non-root nodes and their roots."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right, parent = (
        endpoints[: len(left)],
        endpoints[len(left) :],
        np.arange(len(nodes)),
    )
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        left, right = parent[left], parent[right]
    children = np.flatnonzero(parent != np.arange(len(nodes)))
    return nodes[children], nodes[parent[children]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Given undirected edges ``(node, root)``, map each non-root node to its root, the minimum node of its component.

    Each iteration runs union-find on bounded batches of edges within every partition, followed by one round of
    pointer jumping. Edges are partitioned by their larger endpoint to avoid skew at the centre of a large star, and
    sorted so that contraction is deterministic across task retries.
    """
    edges = edges.select(
        greatest("node", "root").alias("node"), least("node", "root").alias("root")
    )
    while True:
        partitioned = edges.repartition("node").sortWithinPartitions("node", "root")
        edges = stored(
            map_batches(partitioned, _contract_edges, EDGE_SCHEMA).distinct(),
            "components",
        )
        if _is_star_forest(edges):
            return edges
        parents = edges.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("grandparent")
        )
        with_grandparents = edges.join(prepare_lookup_join(parents), "root", "left")
        edges = with_grandparents.select(
            "node", coalesce("grandparent", "root").alias("root")
        )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches, _EDGE_BATCH_BYTES):
        yield pa.record_batch(
            list(union_find(batch["node"].to_numpy(), batch["root"].to_numpy())),
            EDGE_SCHEMA,
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_parent)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("any(has_parent) AND count(*) > 1 AS busy"))
        .filter("busy")
        .count()
        == 0
    )


def assign_component_ids(
    rows: DataFrame, components: DataFrame, id_column: str
) -> DataFrame:
    """Add ``component_id`` (minimum id in the component of the row's ``node``) and ``kept`` (the row has that id).

    ``kept`` is always false for a row with a null id.
    """
    with_roots = rows.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min(id_column).alias("component_id")
    )
    labelled = with_roots.join(prepare_lookup_join(component_ids), "root").drop("root")
    return labelled.withColumn(
        "kept", coalesce(col(id_column) == col("component_id"), lit(False))
    )
