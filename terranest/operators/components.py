"""Connected components by iterative graph contraction."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terranest.operators.joins import skew_safe_join
from terranest.runtime.scratch import materialise, materialise_with_count

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``vertex`` of the undirected edges ``src``-``dst`` with the lowest vertex id in its ``component``.

    Edges are range-partitioned into partitions of bounded size, which co-locates nearby ids and
    spreads high-degree vertices across tasks. Each task computes its local components. Those that
    share a vertex across partitions form the edges of the next, much smaller graph, so the number
    of iterations is logarithmic in the graph's size rather than dependent on its diameter.
    """
    leaders = _assign_component_leaders(
        edges,
        edges_per_task,
        fewest_tasks=edges.sparkSession.sparkContext.defaultParallelism,
    )
    component_ids = leaders.groupBy("leader").agg(F.min("vertex").alias("component"))
    return skew_safe_join(leaders, component_ids, "leader").select(
        "vertex", "component"
    )


def _assign_component_leaders(
    edges: DataFrame, edges_per_task: int, fewest_tasks: int = 1, seed: int = 0
) -> DataFrame:
    """Assign each ``vertex`` a ``leader`` shared by all vertices in its component."""
    symmetric_edges = edges.selectExpr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    )
    edges, n_edges = materialise_with_count(symmetric_edges.distinct())
    n_partitions = max(n_edges // edges_per_task + 1, fewest_tasks)
    partitioned = (
        edges.repartitionByRange(n_partitions, "src", "dst")
        if n_partitions > 1
        else edges.coalesce(1)
    )
    local_components = materialise(
        partitioned.mapInArrow(
            partial(_merge_local_components, seed=seed), "vertex bigint, leader bigint"
        )
    )
    if n_partitions == 1:
        return local_components

    vertex_leaders = local_components.groupBy("vertex").agg(
        F.min("leader").alias("src"), F.max("leader").alias("rival")
    )
    leader_edges = local_components.join(
        vertex_leaders.filter("src != rival"), "vertex"
    ).selectExpr("src", "leader AS dst")
    merged_leaders = _assign_component_leaders(
        leader_edges.filter("src != dst"), edges_per_task, seed=seed + 1
    ).toDF("src", "leader")
    resolved = skew_safe_join(vertex_leaders, merged_leaders, "src", "left")
    return materialise(resolved.selectExpr("vertex", "coalesce(leader, src) AS leader"))


def _merge_local_components(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Assign each vertex in a partition the leader of its local component.

    All tasks choose leaders with the same hash function, so adjacent components often pick the same
    leader, and no ordering of vertex ids can slow down the contraction.
    """
    endpoints = [
        np.stack([batch["src"].to_numpy(), batch["dst"].to_numpy()])
        for batch in batches
    ]
    if not endpoints:
        return
    endpoints = np.concatenate(endpoints, axis=1).ravel()
    _, first_indices, dense_ids = np.unique(
        _hash_ids(endpoints, seed), return_index=True, return_inverse=True
    )
    leader = label_components(*dense_ids.reshape(2, -1), len(first_indices))
    yield pa.record_batch(
        {"vertex": endpoints[first_indices], "leader": endpoints[first_indices[leader]]}
    )


def label_components(src: np.ndarray, dst: np.ndarray, n_vertices: int) -> np.ndarray:
    """Label each vertex with the lowest vertex connected to it by edges ``src``-``dst``, using hooking and pointer jumping."""
    leader = np.arange(n_vertices)
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(leader, np.maximum(src, dst), np.minimum(src, dst))
        while (leader[leader] != leader).any():
            leader = leader[leader]
        src, dst = leader[src], leader[dst]
    return leader


def _hash_ids(ids: np.ndarray, seed: int) -> np.ndarray:
    """Hash 64-bit ids bijectively, using the SplitMix64 multipliers."""
    hashed = ids.view(np.uint64) + np.uint64(seed)
    for multiplier in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        hashed = hashed * np.uint64(multiplier)
        hashed ^= hashed >> np.uint64(31)
    return hashed
