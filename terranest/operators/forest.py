"""Decomposition of a directed graph into trees and the few edges that connect them.

A vertex with exactly one parent belongs to that parent's tree. Every other vertex is the root
(``head``) of a tree, as is the vertex with the smallest ID in a cycle that has no other root. Trees
are traversed by pointer jumping, so a chain or cycle of any length takes a logarithmic number of
iterations, each processing about one row per vertex.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terranest.operators.joins import skew_safe_join, union_by_name
from terranest.runtime.scratch import (
    IterationCheckpoint,
    materialise,
    materialise_with_aggregate,
)


@dataclass(frozen=True)
class Forest:
    """The position of each vertex in its tree, and the edges between trees.

    ``places`` has each vertex's ``id``, ``n_parents``, tree ``parent``, root (``head``) and depth (``hops``).
    ``bridges`` has the edges into roots: from the vertex ``exit``, at depth ``hops`` below the root
    ``src``, to the root ``dst``. ``height`` is the maximum depth across all trees.
    """

    places: DataFrame
    bridges: DataFrame
    height: int

    @classmethod
    def of(cls, vertices: DataFrame, edges: DataFrame, is_root: str = "false") -> Self:
        """Build a forest from vertices (``id``) and edges (``src``, ``dst``).

        Vertices that match the SQL predicate ``is_root`` always start their own tree.
        """
        edges = materialise(edges.select("src", "dst").filter("src != dst").distinct())
        parents = (
            edges.toDF("src", "id")
            .groupBy("id")
            .agg(F.count("*").alias("n_parents"), F.min("src").alias("src"))
        )
        parent_links = vertices.join(parents, "id", "left").selectExpr(
            "id",
            "coalesce(n_parents, 0) AS n_parents",
            f"IF(n_parents = 1 AND NOT ({is_root}), src, NULL) AS parent",
        )
        positions, height = materialise_with_aggregate(
            _assign_heads(parent_links), F.max("hops")
        )
        edges_to_roots = skew_safe_join(
            edges.toDF("exit", "dst"),
            positions.filter("hops = 0").selectExpr("id AS dst"),
            "dst",
        )
        bridges = skew_safe_join(
            edges_to_roots,
            positions.selectExpr("id AS exit", "head AS src", "hops"),
            "exit",
        )
        return cls(positions, materialise(bridges), height or 0)

    def gather(self, df: DataFrame, sum_columns: Sequence[str] = ()) -> DataFrame:
        """Roll up rows so that each vertex (``id``) has the rows of its whole subtree, including its own.

        Rows that match on all other columns are merged by summing their ``sum_columns``.
        """
        group_columns = [column for column in df.columns if column not in sum_columns]
        checkpoint = IterationCheckpoint(df.sparkSession)
        pointers = self.places.selectExpr("id", "parent AS up").dropna()
        for _ in range(max(self.height.bit_length(), 1)):
            propagated = union_by_name(
                [
                    df,
                    skew_safe_join(df, pointers, "id")
                    .withColumn("id", F.col("up"))
                    .drop("up"),
                ]
            )
            merged = (
                propagated.groupBy(*group_columns).agg(
                    *(F.sum(c).alias(c) for c in sum_columns)
                )
                if sum_columns
                else propagated.distinct()
            )
            next_pointers = skew_safe_join(
                pointers, pointers.toDF("up", "further"), "up"
            ).selectExpr("id", "further AS up")
            state = checkpoint.store(union_by_name([merged, next_pointers]))
            df, pointers = (
                state.filter("up IS NULL").drop("up"),
                state.select("id", "up").dropna(),
            )
        return df


def _assign_heads(parent_links: DataFrame) -> DataFrame:
    """Add each vertex's root (``head``) and depth (``hops``), given its ``parent``, which is null for roots."""
    checkpoint = IterationCheckpoint(parent_links.sparkSession)
    unresolved_count_expr = F.count_if(~F.col("arrived"))
    initial_columns = [
        "coalesce(parent, id) AS head",
        "int(parent IS NOT NULL) AS hops",
        "parent IS NULL AS arrived",
    ]
    positions, n_unresolved = checkpoint.measure(
        parent_links.selectExpr("*", *initial_columns, "id AS lowest"),
        unresolved_count_expr,
    )
    jump_length, prev_n_unresolved = 1, None
    # Once an iteration resolves no vertex, the remaining ones cannot reach a root. Continue until the
    # jump length exceeds their count, which guarantees that all their pointers land on a cycle.
    while n_unresolved and (
        n_unresolved != prev_n_unresolved or jump_length <= n_unresolved
    ):
        ancestors = positions.selectExpr(
            "id AS head", "struct(head, hops, arrived, lowest) AS next"
        )
        advanced = skew_safe_join(
            positions.filter("NOT arrived"), ancestors, "head"
        ).selectExpr(
            *parent_links.columns,
            *(
                "next.head",
                "hops + next.hops AS hops",
                "next.arrived",
                "least(lowest, next.lowest) AS lowest",
            ),
        )
        jump_length = 2 * jump_length
        prev_n_unresolved = n_unresolved
        positions, n_unresolved = checkpoint.measure(
            positions.filter("arrived").unionByName(advanced), unresolved_count_expr
        )
    resolved = positions.filter("arrived").drop("arrived", "lowest")
    if not n_unresolved:
        return resolved
    unresolved = positions.filter("NOT arrived")
    cycle_vertices = skew_safe_join(
        unresolved, unresolved.selectExpr("head AS id").distinct(), "id", "semi"
    )
    with_cycle_roots = unresolved.join(
        cycle_vertices.selectExpr("lowest AS id", "true AS opens").distinct(),
        "id",
        "left",
    )
    return resolved.unionByName(
        _assign_heads(
            with_cycle_roots.selectExpr(
                "id", "n_parents", "IF(opens, NULL, parent) AS parent"
            )
        )
    )
