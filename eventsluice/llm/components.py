"""Connected components by iterative graph contraction, with a bounded number of edges per task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by

from eventsluice.llm.corpus import Workspace
from eventsluice.llm.texts import splitmix64

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, work: Workspace, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each vertex (``item``) with a representative vertex of its connected ``component``.

    ``edges`` has the columns ``item`` and ``other`` and should already be materialized.

    Edges are hash-partitioned on both endpoints, so high-degree vertices don't cause skew. Each task
    contracts its partition, and each vertex is assigned to one of its local roots. Edges that still connect
    different roots are processed recursively until they fit in one task. Roots are chosen in hash order,
    which shortens long chains quickly.
    """
    num_partitions = -(-edges.count() // edges_per_task)
    partitioned = (
        edges.repartition(num_partitions, "item", "other")
        if num_partitions > 1
        else edges.coalesce(1)
    )
    roots = work.keep(
        partitioned.mapInArrow(
            _contract_edges, "item bigint, other bigint, rank bigint"
        )
    )
    if num_partitions <= 1:
        return roots.selectExpr("item", "other AS component")

    labels = work.keep(roots.groupBy("item").agg(min_by("other", "rank").alias("root")))
    remaining_edges = (
        roots.join(labels, "item")
        .join(labels.toDF("other", "other_root"), "other")
        .filter("root <> other_root")
        .selectExpr(
            "least(root, other_root) AS item", "greatest(root, other_root) AS other"
        )
        .distinct()
    )
    components = connected_components(
        work.keep(remaining_edges), work, edges_per_task
    ).toDF("root", "component")
    return work.keep(
        labels.join(components, "root", "left").selectExpr(
            "item", "coalesce(component, root) AS component"
        )
    )


def find_local_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct vertices and their roots. A root is the vertex with the lowest hash in its component."""
    endpoints = np.concatenate([src, dst])
    _, first_indices, codes = np.unique(
        _hash_rank(endpoints), return_index=True, return_inverse=True
    )
    left, right = np.split(codes, 2)
    parent = np.arange(len(first_indices))
    while (left != right).any():
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        left, right = parent[left], parent[right]
    return endpoints[first_indices], endpoints[first_indices][parent]


def _hash_rank(vertices: np.ndarray) -> np.ndarray:
    return splitmix64(vertices.view(np.uint64)).view(np.int64)


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        edges = pa.concat_batches(all_batches)
        vertices, roots = find_local_roots(
            edges["item"].to_numpy(), edges["other"].to_numpy()
        )
        yield pa.record_batch(
            {"item": vertices, "other": roots, "rank": _hash_rank(roots)}
        )
