"""Hierarchical navigable small-world (HNSW) graph for inner product search within one shard.

Nodes are numbered in random order, and each layer contains the first ``1 / degree`` of the nodes in
the layer below. Each layer can therefore be stored as one dense array with a fixed number of neighbour
slots per node, where -1 marks an empty slot. Insertions and searches are vectorised over batches.
"""

import dataclasses
from typing import Self

import numpy as np

from terranest.llm.batches import find_run_starts
from terranest.runtime.arrays import sizes_to_offsets, concat_ranges

VECTOR_BATCH_SIZE = 256


@dataclasses.dataclass(frozen=True)
class SmallWorldGraph:
    """An HNSW graph of float32 ``vectors``, with one adjacency array per layer, starting from the base layer."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, width: int) -> Self:
        """Build the graph by linking each node to ``degree`` of its ``width`` nearest candidates.

        Each node has ``2 * degree`` slots to leave room for reverse edges.
        """
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > degree:
            layer_sizes.append(layer_sizes[-1] // degree)
        graph = cls(_scale_to_float32(vectors), [])
        for size in reversed(layer_sizes):
            graph.layers.insert(0, np.full((size, 2 * degree), -1, np.int32))
            for start in range(0, size, VECTOR_BATCH_SIZE):
                graph._insert(
                    np.arange(start, min(start + VECTOR_BATCH_SIZE, size)),
                    degree,
                    width,
                )
        return graph

    @classmethod
    def from_slots(
        cls, vectors: np.ndarray, slots: np.ndarray, offsets: np.ndarray
    ) -> Self:
        """Reconstruct a graph from the output of the ``slots`` method."""
        slots_per_layer = np.diff(offsets).min()
        layer_counts = np.diff(offsets) // slots_per_layer
        starts = (
            offsets[:-1][layer_counts > level] + level * slots_per_layer
            for level in range(layer_counts.max())
        )
        return cls(
            _scale_to_float32(vectors),
            [slots[start[:, None] + np.arange(slots_per_layer)] for start in starts],
        )

    def slots(self) -> tuple[np.ndarray, np.ndarray]:
        """Flatten all layers into one array ordered by node, and return it with the per-node offsets."""
        node_ids = np.concatenate([np.arange(len(layer)) for layer in self.layers])
        slots = np.concatenate(self.layers)[np.argsort(node_ids, kind="stable")]
        return slots.ravel(), sizes_to_offsets(np.bincount(node_ids) * slots.shape[1])

    def search(self, queries: np.ndarray, width: int) -> np.ndarray:
        """Return the ``width`` nearest nodes found for each query, unordered and padded with -1."""
        queries = _scale_to_float32(queries, axis=1)
        return self._walk(self.layers[0], queries, self._descend(queries), width)[0]

    def _descend(self, queries: np.ndarray) -> np.ndarray:
        entry_points = np.zeros(len(queries), np.int32)
        for layer in reversed(self.layers[1:]):
            entry_points = self._walk(layer, queries, entry_points, 1)[0][:, 0]
        return entry_points

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search on one layer until each query's top ``width`` nodes have all been expanded."""
        nodes = np.full((len(queries), width), -1, np.int32)
        scores = np.full(nodes.shape, -np.inf, np.float32)
        nodes[:, 0], scores[:, 0] = entry_points, np.einsum(
            "ij,ij->i", self.vectors[entry_points], queries
        )
        frontier_scores = scores.copy()
        active = np.arange(len(queries))
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, -1] = visited[active, entry_points] = True
        while len(active):
            best_idx = frontier_scores[active].argmax(axis=1)
            frontier_scores[active, best_idx] = -np.inf
            neighbours = layer[nodes[active, best_idx]]
            query_idx, slot = np.nonzero(~visited[active[:, None], neighbours])
            visited[active[query_idx], neighbours[query_idx, slot]] = True
            new_scores = np.full(neighbours.shape, -np.inf, np.float32)
            new_scores[query_idx, slot] = np.einsum(
                "ij,ij->i",
                self.vectors[neighbours[query_idx, slot]],
                queries[active[query_idx]],
            )

            improved = new_scores.max(axis=1) > scores[active].min(axis=1)
            rows = active[improved]
            neighbours = neighbours[improved]
            new_scores = new_scores[improved]
            top_idx = np.argpartition(
                np.hstack([scores[rows], new_scores]), -width, axis=1
            )[:, -width:]
            top_idx += np.arange(len(rows))[:, None] * (width + layer.shape[1])
            for current, new in (
                (nodes, neighbours),
                (scores, new_scores),
                (frontier_scores, new_scores),
            ):
                current[rows] = np.hstack([current[rows], new]).take(top_idx)
            active = active[frontier_scores[active].max(axis=1) > -np.inf]
        return nodes, scores

    def _insert(self, new_nodes: np.ndarray, degree: int, width: int) -> None:
        """Insert consecutive nodes into the current bottom layer, linking them to search results and to each other."""
        layer = self.layers[0]
        vectors = self.vectors[new_nodes]
        candidates = np.where(new_nodes == new_nodes[:, None], -1, new_nodes)
        scores = vectors @ vectors.T
        if new_nodes[0]:
            can_descend = len(self.layers) > 1 and new_nodes[0] >= len(self.layers[1])
            entry_points = (
                self._descend(vectors)
                if can_descend
                else np.zeros(len(new_nodes), np.int32)
            )
            neighbours, neighbour_scores = self._walk(
                layer, vectors, entry_points, width
            )
            candidates = np.hstack([candidates, neighbours])
            scores = np.hstack([scores, neighbour_scores])
        selected = self._choose(candidates, scores, width, degree)
        layer[new_nodes, : selected.shape[1]] = selected

        order = np.argsort(selected, axis=None, kind="stable")[
            np.count_nonzero(selected < 0) :
        ]
        targets = selected.take(order)
        sources = new_nodes[order // selected.shape[1]]
        needs_reverse_edge = (layer[targets] != sources[:, None]).all(axis=1)
        self._link_back(targets[needs_reverse_edge], sources[needs_reverse_edge])

    def _link_back(self, targets: np.ndarray, sources: np.ndarray) -> None:
        """Add reverse edges from sorted ``targets`` to ``sources``, pruning overflowing nodes to leave spare slots."""
        layer = self.layers[0]
        starts = find_run_starts(targets)
        unique_targets = targets[starts]
        num_added = np.diff(starts, append=len(targets))
        capacity = layer.shape[1]
        num_used = np.count_nonzero(layer[unique_targets] >= 0, axis=1)
        adjacency = np.pad(
            layer[unique_targets],
            ((0, 0), (0, num_added.max(initial=0))),
            constant_values=-1,
        )
        adjacency[
            np.arange(len(unique_targets)).repeat(num_added),
            concat_ranges(num_used, num_added),
        ] = sources
        layer[unique_targets] = adjacency[:, :capacity]
        overflow_idx = np.flatnonzero(num_used + num_added > capacity)
        overflow_idx = overflow_idx[np.argsort((num_used + num_added)[overflow_idx])]
        for batch_start in range(0, len(overflow_idx), VECTOR_BATCH_SIZE):
            batch_idx = overflow_idx[batch_start : batch_start + VECTOR_BATCH_SIZE]
            candidates = adjacency[batch_idx, : (num_used + num_added)[batch_idx].max()]
            scores = np.einsum(
                "ijk,ik->ij",
                self.vectors[candidates],
                self.vectors[unique_targets[batch_idx]],
            )
            selected = self._choose(
                candidates, scores, 2 * capacity, capacity - capacity // 8
            )
            layer[unique_targets[batch_idx]] = np.pad(
                selected, ((0, 0), (0, capacity // 8)), constant_values=-1
            )

    def _choose(
        self, candidates: np.ndarray, scores: np.ndarray, width: int, count: int
    ) -> np.ndarray:
        """Select ``count`` neighbours from each node's top ``width`` candidates using the HNSW heuristic.

        Candidates that are closer to the node than to any already selected neighbour take priority.
        """
        order = np.argsort(np.where(candidates < 0, np.inf, -scores), axis=1)[:, :width]
        candidates = np.take_along_axis(candidates, order, 1)
        scores = np.take_along_axis(scores, order, 1)
        vectors = self.vectors[candidates]
        dominates = (
            vectors @ np.ascontiguousarray(vectors.transpose(0, 2, 1))
            > scores[:, None, :]
        )
        pruned = candidates < 0
        for rank in range(candidates.shape[1] - 1):
            pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~pruned[:, rank, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(pruned, axis=1, kind="stable")[:, :count], 1
        )


def _scale_to_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale vectors into float32 range and cast them. Scaling preserves the ranking of inner products."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)
