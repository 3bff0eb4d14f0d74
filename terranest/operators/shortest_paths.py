"""Multi-source shortest paths: the distance from every node of a spatial network to its nearest source.

Iterative edge relaxation would need as many iterations as the longest path has edges. Instead, the
network is partitioned into compact blocks of bounded size, connected by shared boundary nodes.

1. Each block contracts its chains, dead ends and forks into shortcut edges, leaving the core graph.
2. If the core is much smaller, it is solved recursively. Otherwise, as with a street grid, it is
   searched block by block, exchanging improved distances at the boundary nodes until convergence.
3. Once the boundary distances are known, one Dijkstra search per block gives the final distances.
"""

import heapq
import itertools
import math
from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from terranest.functions.curve import hilbert_index
from terranest.operators.joins import union_by_name
from terranest.runtime.arrays import sizes_to_offsets
from terranest.runtime.parallel import repartition_by_key
from terranest.runtime.scratch import (
    IterationCheckpoint,
    materialise,
    materialise_with_count,
)

EDGES_PER_BLOCK = 100_000
# Each iteration stores only the boundary nodes it improved. These deltas are compacted after this many iterations.
COMPACT_AFTER = 4

_EDGE_SCHEMA = pa.schema(
    {"block": pa.int32(), "src": pa.int64(), "dst": pa.int64(), "length": pa.float64()}
)
_LABEL_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "node": pa.int64(),
        "distance": pa.float64(),
        "source": pa.int64(),
    }
)


def find_nearest_source(
    edges: DataFrame, sources: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return ``node``, ``distance`` and the nearest ``source`` for each node reachable from a source.

    ``edges`` is undirected and has ``src``, ``dst``, ``length`` and a position ``x``, ``y``.
    ``sources`` has ``node``.
    """
    indexed_edges, n_edges = materialise_with_count(
        edges.select("src", "dst", "length", hilbert_index("x", "y").alias("place"))
    )
    seeds = sources.selectExpr("node", "0d AS distance", "node AS source").distinct()
    return _solve_shortest_paths(
        indexed_edges,
        n_edges,
        seeds,
        edges_per_block,
        edges.sparkSession.sparkContext.defaultParallelism,
    )


def _solve_shortest_paths(
    edges: DataFrame,
    n_edges: int,
    sources: DataFrame,
    edges_per_block: int,
    min_blocks: int = 1,
) -> DataFrame:
    n_blocks = max(n_edges // edges_per_block + 1, min_blocks)
    partitioned = edges.repartitionByRange(n_blocks, "place", "src", "dst")
    blocks = materialise(
        partitioned.selectExpr("spark_partition_id() AS block", "src", "dst", "length")
    )
    block_nodes = blocks.selectExpr(
        "block", "explode(array(src, dst)) AS node"
    ).distinct()
    seeds = block_nodes.join(sources, "node")
    if n_blocks > 1:
        seeds = materialise(seeds)
        boundary_nodes = materialise(
            block_nodes.join(
                block_nodes.groupBy("node").count().where("count > 1"), "node", "semi"
            )
        )
        core_edges, n_core_edges = materialise_with_count(
            _apply_per_block(
                _contract_low_degree_nodes,
                blocks,
                union_by_name([boundary_nodes, seeds]),
                _EDGE_SCHEMA,
            )
        )
        if n_core_edges < max(n_edges // 2, edges_per_block):
            sources = seeds.drop("block").distinct()
            core_labels = _solve_shortest_paths(
                core_edges.withColumnRenamed("block", "place"),
                n_core_edges,
                sources,
                edges_per_block,
            )
            seeds = union_by_name(
                [seeds, materialise(boundary_nodes.join(core_labels, "node"))]
            )
        else:
            seeds = _relax_boundary_nodes(core_edges, boundary_nodes, seeds)
    return _best(_apply_per_block(_dijkstra, blocks, seeds, _LABEL_SCHEMA), "node")


def _relax_boundary_nodes(
    blocks: DataFrame, boundary_nodes: DataFrame, seeds: DataFrame
) -> DataFrame:
    """Return each block's ``seeds`` together with the final distances of its boundary nodes.

    Each search restarts only from the boundary nodes that improved, and stops at those it cannot improve.
    Blocks without updates are skipped.
    """
    compacted_checkpoint = IterationCheckpoint(blocks.sparkSession)
    delta_checkpoints = [
        IterationCheckpoint(blocks.sparkSession) for _ in range(COMPACT_AFTER)
    ]
    frontier, label_dfs = seeds, [seeds.drop("block")]
    for checkpoint in itertools.cycle(delta_checkpoints):
        best_labels = _best(union_by_name(label_dfs), "node")
        active_blocks = frontier.select("block").distinct()
        upper_bounds = boundary_nodes.join(active_blocks, "block", "semi").join(
            best_labels.drop("source"), "node"
        )
        block_labels = _apply_per_block(
            _dijkstra,
            blocks.join(active_blocks, "block", "semi"),
            union_by_name([frontier, upper_bounds]),
            _LABEL_SCHEMA,
        )
        boundary_labels = block_labels.join(
            boundary_nodes, ["block", "node"], "semi"
        ).join(frontier, ["block", "node", "distance"], "anti")
        improved, n_improved = checkpoint.measure(
            _best(boundary_labels, "node"), F.count("*")
        )
        label_dfs.append(improved)
        if not n_improved:
            return union_by_name([seeds, boundary_nodes.join(best_labels, "node")])
        if checkpoint is delta_checkpoints[-1]:
            label_dfs = [
                compacted_checkpoint.store(_best(union_by_name(label_dfs), "node"))
            ]
        frontier = boundary_nodes.join(improved, "node")


def _best(labels: DataFrame, *key: str) -> DataFrame:
    return (
        labels.groupBy(*key)
        .agg(F.expr("min(struct(distance, source)) AS best"))
        .select(*key, "best.*")
    )


def _apply_per_block(
    func: Callable[..., list], blocks: DataFrame, nodes: DataFrame, schema: pa.Schema
) -> DataFrame:
    """Apply ``func(edges, nodes)`` to each block and prepend the block ID to the columns it returns."""

    def process_block(
        key: tuple[pa.Scalar], edges: pa.Table, block_nodes: pa.Table
    ) -> pa.Table:
        columns = func(edges, block_nodes)
        return pa.table([pa.repeat(key[0], len(columns[0])), *columns], schema=schema)

    nodes = repartition_by_key(
        nodes.withColumnRenamed("block", "of_block"), "of_block"
    ).groupBy("of_block")
    return (
        repartition_by_key(blocks, "block")
        .groupBy("block")
        .cogroup(nodes)
        .applyInArrow(process_block, from_arrow_schema(schema))
    )


def _contract_low_degree_nodes(edges: pa.Table, kept: pa.Table) -> list:
    """Contract nodes of degree at most three, except those in ``kept``, and return the remaining edges.

    The degree limit ensures that the edge count never increases.
    """
    adjacency = defaultdict(dict)

    def add_edge(a: int, b: int, length: float) -> None:
        if a != b and length < adjacency[a].get(b, math.inf):
            adjacency[a][b] = adjacency[b][a] = length

    for edge in zip(
        *(edges[column].to_numpy().tolist() for column in ("src", "dst", "length"))
    ):
        add_edge(*edge)
    pinned = set(kept["node"].to_numpy().tolist())
    pending = list(adjacency)
    while pending:
        node = pending.pop()
        if node in adjacency and node not in pinned and len(adjacency[node]) <= 3:
            neighbours = adjacency.pop(node)
            for neighbour in neighbours:
                del adjacency[neighbour][node]
            for a, b in itertools.combinations(neighbours, 2):
                add_edge(a, b, neighbours[a] + neighbours[b])
            pending += neighbours
    remaining = [
        (a, b, length)
        for a, neighbours in adjacency.items()
        for b, length in neighbours.items()
        if a < b
    ]
    return list(zip(*remaining)) or [[]] * 3


def _dijkstra(edges: pa.Table, labels: pa.Table) -> list:
    """Run Dijkstra from the ``labels`` that have a source, returning node, distance and source columns.

    A label with a null source is an upper bound: the search expands that node only if it finds a shorter path.
    """
    all_node_ids = np.concatenate([edges["src"], edges["dst"], labels["node"]])
    node_ids, node_idx = np.unique(all_node_ids, return_inverse=True)
    tails, labelled_nodes = np.split(node_idx, [2 * len(edges)])
    order = np.argsort(tails)
    offsets = sizes_to_offsets(np.bincount(tails, minlength=len(node_ids))).tolist()
    heads = np.roll(tails, len(edges))[order].tolist()
    lengths = np.tile(edges["length"], 2)[order].tolist()

    distances = np.full(len(node_ids), math.inf)
    is_seed = labels["source"].is_valid().to_numpy()
    np.minimum.at(distances, labelled_nodes, labels["distance"].to_numpy())
    seeds = labels.filter(is_seed)
    queue = sorted(
        zip(
            seeds["distance"].to_pylist(),
            seeds["source"].to_pylist(),
            labelled_nodes[is_seed].tolist(),
        )
    )
    distances, source_by_node = distances.tolist(), {}
    while queue:
        distance, source, node = heapq.heappop(queue)
        if distance == distances[node] and node not in source_by_node:
            source_by_node[node] = source
            for edge in range(offsets[node], offsets[node + 1]):
                if (new_distance := distance + lengths[edge]) < distances[heads[edge]]:
                    distances[heads[edge]] = new_distance
                    heapq.heappush(queue, (new_distance, source, heads[edge]))
    settled = list(source_by_node)
    return [
        node_ids[settled],
        np.array(distances)[settled],
        list(source_by_node.values()),
    ]
