"""Distributed connected components for graphs of any diameter.

Each iteration computes local components within each partition, then contracts the graph to their
roots. Roots are chosen by a hash that is reseeded every iteration, so a path shrinks by a constant
factor each time, regardless of id order. Each task holds a bounded number of edges in memory, even
if one link or component spans most of the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import lookup
from orderloom.session import (
    checkpointed,
    write_scratch_table,
    ship_library_to_executors,
)

EDGES_PER_MERGE = 500_000


def connected_components(
    links: DataFrame, edges_per_merge: int = EDGES_PER_MERGE
) -> DataFrame:
    """Assign a ``component`` label to each connected ``node`` in ``links``.

    Nodes are connected if they share a non-null ``link``. Isolated nodes are omitted. ``links`` is
    read twice.
    """
    return components_of_edges(_build_star_edges(links), edges_per_merge)


def components_of_edges(
    edges: DataFrame, edges_per_merge: int = EDGES_PER_MERGE
) -> DataFrame:
    """Label each ``node`` in a two-column edge list with the root node of its ``component``."""
    ship_library_to_executors()
    edges = edges.toDF("node", "hub")
    levels = []
    while True:
        merged = _merge_within_partitions(edges, len(levels), edges_per_merge)
        memberships = write_scratch_table(merged, "memberships")
        levels.append(
            memberships.groupBy("node").agg(F.min("leader").alias("component"))
        )
        # A node assigned to multiple local roots links those roots in the next iteration.
        edges = checkpointed(
            _build_star_edges(memberships.selectExpr("node AS link", "leader AS node"))
        )
        if edges.isEmpty():
            break

    labels = levels.pop()
    while levels:
        parent_labels = labels.selectExpr("node AS component", "component AS merged")
        labels = checkpointed(
            lookup(levels.pop(), parent_labels, ["component"]).selectExpr(
                "node", "coalesce(merged, component) AS component"
            )
        )
    return labels


def compute_component_labels(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest node index in the component of each node in ``range(num_nodes)``."""
    parent = np.arange(num_nodes)
    while (unmerged := parent[left] != parent[right]).any():
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    return parent


def _build_star_edges(links: DataFrame) -> DataFrame:
    """Connect each node to the smallest node of each of its links, avoiding all-pairs edges."""
    hubs = (
        links.groupBy("link")
        .agg(F.min("node").alias("hub"), F.max("node").alias("last"))
        .filter("hub != last")
    )
    edges = lookup(links, hubs, ["link"], "inner").filter("node != hub")
    return edges.select("node", "hub").distinct()


def _merge_within_partitions(
    edges: DataFrame, seed: int, edges_per_merge: int
) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, edges_per_merge):
            yield from _find_component_roots(chunk).to_batches()

    ranked = edges.selectExpr(
        "*",
        f"xxhash64({seed}, node) AS node_rank",
        f"xxhash64({seed}, hub) AS hub_rank",
    )
    node_type = edges.schema["node"].dataType.simpleString()
    # Colocate each hub's edges in one partition, unless Spark splits it because of skew.
    return ranked.hint("rebalance", "hub").mapInArrow(
        merge_partition, f"node {node_type}, leader {node_type}"
    )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    pending = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        pending = table if pending is None else pa.concat_tables([pending, table])
        while pending.num_rows >= chunk_size:
            yield pending.slice(0, chunk_size)
            pending = pending.slice(chunk_size)
    if pending is not None and pending.num_rows:
        yield pending


def _find_component_roots(edges: pa.Table) -> pa.Table:
    """Map each node in ``edges`` to the lowest-ranked node of its component."""
    endpoints = pa.concat_tables(
        edges.select([col_name, f"{col_name}_rank"]).rename_columns(["node", "rank"])
        for col_name in ("node", "hub")
    )
    encoded = endpoints["node"].combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    ranks = np.empty(len(encoded.dictionary), dtype=np.int64)
    ranks[codes] = endpoints["rank"].to_numpy()
    rank_order = np.argsort(ranks)
    nodes = encoded.dictionary.take(rank_order)
    left, right = np.argsort(rank_order)[codes].reshape(2, -1)
    roots = compute_component_labels(len(nodes), left, right)
    return pa.table({"node": nodes, "leader": nodes.take(roots)})
