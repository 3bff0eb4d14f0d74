"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard and a global top-k merge."""

import dataclasses
import math
from collections.abc import Callable
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terranest.llm.small_world import VECTOR_BATCH_SIZE, SmallWorldGraph
from terranest.operators.ranking import top_n_per_group
from terranest.runtime.arrays import sizes_to_offsets, concat_ranges
from terranest.runtime.parallel import repartition_by_key
from terranest.runtime.scratch import materialise

QUERIES_PER_BLOCK = 16384

_NODES_SCHEMA = "dimension int, shard int, node bigint, ids array<bigint>, vector array<double>, slots array<int>"
_RESULTS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclasses.dataclass(frozen=True)
class NeighbourIndex:
    """A sharded HNSW index, stored as a regular table with one row per graph node.

    Indexed rows and queries are skipped if their id is null or their vector is null, all zeros, or
    contains a null or non-finite component. Only vectors of the same dimension are compared.
    Duplicate ids are returned once, with their highest score. Other columns are ignored.
    """

    nodes: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        shard_rows: int = 16384,
        degree: int = 40,
        width: int = 64,
    ) -> Self:
        """Hash rows (``vec_id``, ``embedding``) into shards and index them. Equal vectors in a shard share a node."""
        if degree < 2:
            raise ValueError("a node needs at least two neighbours")
        valid_df = _filter_valid_vectors(vectors)
        num_shards = math.ceil(max(valid_df.count(), 1) / shard_rows)

        def build_shard(table: pa.Table) -> pa.Table:
            return _build_shard(table, degree, width)

        sharded_df = valid_df.withColumn(
            "shard", F.expr(f"pmod(hash(vec_id, vector), {num_shards})")
        )
        grouped = (
            sharded_df.repartitionById(num_shards, "shard")
            .distinct()
            .groupBy("shard", "dimension")
        )
        return cls(materialise(grouped.applyInArrow(build_shard, _NODES_SCHEMA)))

    def search(self, queries: DataFrame, count: int, width: int = 96) -> DataFrame:
        """Find the top ``count`` neighbours of each query (``vec_id``, ``embedding``), excluding its own id.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and a double-precision ``score``, with
        ties broken by the lower id. A larger beam ``width`` improves recall. Shards with at most
        ``width`` nodes are scanned exhaustively.
        """
        width = max(width, count + 1)

        def make_candidate_finder(
            nodes: pa.Table, vectors: np.ndarray
        ) -> Callable[[np.ndarray], np.ndarray]:
            if len(vectors) <= width:
                return lambda query_vectors: np.tile(
                    np.arange(len(vectors)), (len(query_vectors), 1)
                )
            graph = SmallWorldGraph.from_slots(vectors, *_flatten_lists(nodes["slots"]))
            return lambda query_vectors: graph.search(query_vectors, width)

        return self._best(queries, count, make_candidate_finder)

    def recall(self, queries: DataFrame, results: DataFrame, count: int) -> float:
        """Return the fraction of the exact (brute-force) top ``count`` neighbours that appear in ``results``."""

        def make_candidate_finder(
            _: pa.Table, vectors: np.ndarray
        ) -> Callable[[np.ndarray], np.ndarray]:
            top_k = min(2 * count + 1, len(vectors))
            return lambda query_vectors: np.argpartition(
                query_vectors @ vectors.T, -top_k, axis=1
            )[:, -top_k:]

        hits_df = results.select("query_id", "vec_id", F.lit(1).alias("hit"))
        joined_df = self._best(queries, count, make_candidate_finder).join(
            hits_df, ["query_id", "vec_id"], "left"
        )
        return joined_df.selectExpr("coalesce(avg(coalesce(hit, 0)), 1D)").first()[0]

    def _best(
        self, queries: DataFrame, count: int, finder_factory: Callable
    ) -> DataFrame:
        """Replicate each query block to every shard, score the candidates exactly, and merge the top results."""

        def search_shard(nodes: pa.Table, block: pa.Table) -> pa.Table:
            return (
                _search_shard(nodes, block, count, finder_factory)
                if len(nodes) and len(block)
                else _RESULTS_SCHEMA.empty_table()
            )

        valid_df = _filter_valid_vectors(queries).distinct()
        keys = ("dimension", "shard", "block")
        num_blocks = math.ceil(max(valid_df.count(), 1) / QUERIES_PER_BLOCK)
        last_shard = self.nodes.agg(F.max("shard")).first()[0] or 0
        nodes_df = self.nodes.selectExpr(
            "*", f"explode(sequence(0L, {num_blocks - 1})) AS block"
        )
        queries_df = valid_df.selectExpr(
            "*",
            f"explode(sequence(0, {last_shard})) AS shard",
            f"pmod(xxhash64(vec_id, vector), {num_blocks}) AS block",
        )
        cogrouped = (
            repartition_by_key(nodes_df, *keys)
            .groupBy(*keys)
            .cogroup(repartition_by_key(queries_df, *keys).groupBy(*keys))
        )
        matches_df = cogrouped.applyInArrow(
            search_shard, "query_id bigint, vec_id bigint, score double"
        )
        deduplicated_df = (
            matches_df.repartition("query_id")
            .groupBy("query_id", "vec_id")
            .agg(F.max("score").alias("score"))
        )
        ranked_df = top_n_per_group(
            deduplicated_df, ["query_id"], [F.desc("score"), "vec_id"], count, "rank"
        )
        return ranked_df.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    is_finite_nonzero = (
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )
    return typed_df.filter(f"vec_id IS NOT NULL AND {is_finite_nonzero}").withColumn(
        "dimension", F.size("vector")
    )


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), sizes_to_offsets(lists.value_lengths())


def _to_matrix(table: pa.Table) -> np.ndarray:
    return _flatten_lists(table["vector"])[0].reshape(len(table), -1)


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets, values.ravel())


def _build_shard(table: pa.Table, degree: int, width: int) -> pa.Table:
    unique_vectors, inverse = np.unique(_to_matrix(table), axis=0, return_inverse=True)
    permutation = np.random.default_rng(0).permutation(len(unique_vectors))
    vectors = unique_vectors[permutation]
    row_to_node = np.argsort(permutation)[inverse]
    ids = table["vec_id"].to_numpy()
    return pa.table(
        {
            name: pa.repeat(table[name][0], len(vectors))
            for name in ("dimension", "shard")
        }
        | {
            "node": np.arange(len(vectors)),
            "ids": _to_list_array(
                ids[np.lexsort((ids, row_to_node))],
                sizes_to_offsets(np.bincount(row_to_node)),
            ),
            "vector": _to_list_array(
                vectors, np.arange(len(vectors) + 1) * vectors.shape[1]
            ),
            "slots": _to_list_array(
                *SmallWorldGraph.build(vectors, degree, width).slots()
            ),
        }
    )


def _search_shard(
    nodes: pa.Table, block: pa.Table, count: int, finder_factory: Callable
) -> pa.Table:
    nodes = nodes.sort_by("node")
    vectors, (ids, offsets) = _to_matrix(nodes), _flatten_lists(nodes["ids"])
    find_candidates = finder_factory(nodes, vectors)
    transposed = np.ascontiguousarray(vectors.T)
    results = []
    for start in range(0, len(block), VECTOR_BATCH_SIZE):
        batch = block.slice(start, VECTOR_BATCH_SIZE)
        queries, query_ids = _to_matrix(batch), batch["vec_id"].to_numpy()
        candidates = find_candidates(queries)
        query_idx, node_idx = (
            np.nonzero(candidates >= 0)[0],
            candidates[candidates >= 0],
        )
        # Sum one component at a time so that equal vectors get identical scores in every shard.
        scores = sum(
            query_col[query_idx] * node_col[node_idx]
            for query_col, node_col in zip(queries.T, transposed)
        )

        id_counts = np.minimum(np.diff(offsets)[node_idx], count + 1)
        query_idx, match_ids, scores = (
            query_idx.repeat(id_counts),
            ids[concat_ranges(offsets[node_idx], id_counts)],
            scores.repeat(id_counts),
        )
        order = np.lexsort((match_ids, -scores, query_idx))
        order = order[(match_ids != query_ids[query_idx])[order]]
        top_idx = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < count
        ]
        results.append(
            pa.table(
                [query_ids[query_idx[top_idx]], match_ids[top_idx], scores[top_idx]],
                schema=_RESULTS_SCHEMA,
            )
        )
    return pa.concat_tables(results)
