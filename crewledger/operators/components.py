"""Connected components by iterative graph contraction.

In each iteration, every task finds the components of its own partition of the edges, each node
picks one of its candidate representatives, and the edges are relabeled with those representatives.
Representatives are chosen by a hash that is reseeded every iteration, which shrinks any graph,
including chains, by a constant factor in expectation (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020). Edges are partitioned by both endpoints, so high-degree nodes
do not cause skew.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from crewledger.session import materialize

# Approximate number of edges a task holds in memory at once. Partitions are coalesced to this size
# because processing more edges together reduces the number of iterations.
EDGES_PER_TASK = 1_000_000


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= EDGES_PER_TASK:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _find_local_components(
    left: np.ndarray, right: np.ndarray, node_count: int
) -> np.ndarray:
    """Return the smallest node index in each node's component. Nodes are indexed from 0."""
    root = np.arange(node_count)
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
    return root


def _propose_representatives(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for edges in _coalesce_batches(batches):
        endpoints = pa.concat_arrays(
            edges["a"].chunks + edges["b"].chunks
        ).dictionary_encode()
        nodes = endpoints.dictionary
        codes = endpoints.indices.to_numpy()
        hashes = np.empty(len(nodes), np.int64)
        hashes[codes] = np.concatenate(
            [edges["a_lot"].to_numpy(), edges["b_lot"].to_numpy()]
        )
        hash_order = np.argsort(hashes)
        left, right = np.split(np.argsort(hash_order)[codes], 2)
        root = _find_local_components(left, right, len(nodes))
        yield pa.record_batch(
            {"node": nodes.take(hash_order), "label": nodes.take(hash_order[root])}
        )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.filter(col("a") != col("b"))
    return valid_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _pick_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return xxhash64(lit(seed), column)

    node_type = edges.schema["a"].dataType.simpleString()
    candidates = edges.select(
        "a", "b", hash_node("a").alias("a_lot"), hash_node("b").alias("b_lot")
    ).mapInArrow(_propose_representatives, f"node {node_type}, label {node_type}")
    return candidates.groupBy("node").agg(
        min_by("label", hash_node("label")).alias("label")
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    label_lookup = labels.select(
        col("node").alias(column), col("label").alias("_label")
    )
    joined = df.join(label_lookup, column, "left")
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")


def connected_components(edges: DataFrame, source: str, target: str) -> DataFrame:
    """Return each connected ``node`` with a ``label``, the representative node of its component.

    Self-loops and edges with a null endpoint are ignored. Each iteration is materialized to shared
    storage, so losing an executor only requires recomputing part of one iteration.
    """
    edges = materialize(_deduplicate_edges(edges.select(source, target).toDF("a", "b")))
    label_stack, edge_count = [], edges.count()
    while not label_stack or edge_count:
        num_partitions = 1 + edge_count // EDGES_PER_TASK
        labels = materialize(
            _pick_representatives(edges.coalesce(num_partitions), seed=len(label_stack))
        )
        label_stack.append(labels)
        if num_partitions == 1:
            break
        edges = materialize(
            _deduplicate_edges(_relabel(_relabel(edges, "a", labels), "b", labels))
        )
        edge_count = edges.count()

    labels = label_stack.pop()
    while label_stack:
        labels = materialize(_relabel(label_stack.pop(), "label", labels))
    return labels.select("node", "label")


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
