"""Traversals of ``HAS_CHILD`` edges to any depth that tolerate cycles and multiple parents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terranest.graph.model import Graph
from terranest.levels import COUNTRY
from terranest.operators.closure import transitive_closure
from terranest.operators.forest import Forest
from terranest.operators.joins import skew_safe_join, union_by_name
from terranest.runtime.parallel import run_concurrently
from terranest.runtime.scratch import IterationCheckpoint, materialise

_IS_ROOT = f"array_contains(labels, '{COUNTRY.label}')"


def ancestors(graph: Graph) -> DataFrame:
    """Return every ancestor-descendant pair of distinct vertices, with the shortest path length as ``hops``."""
    return (
        transitive_closure(_edges(graph))
        .filter("src != dst")
        .toDF("ancestor_id", "descendant_id", "hops")
    )


def compute_subtree_totals(graph: Graph) -> DataFrame:
    """Count the units and roads under each vertex. Those reachable by multiple paths are counted once.

    Counts are summed within each tree. Only items that could be double-counted are propagated upwards
    by id: the head of another tree, which represents that whole tree, and a road linked to multiple units.
    """
    forest = Forest.of(graph.admins, _edges(graph))
    units_per_road = graph.in_admin.groupBy("road_id").agg(
        F.count("*").alias("n_units")
    )
    road_edges = materialise(
        skew_safe_join(graph.in_admin, units_per_road, "road_id").withColumnRenamed(
            "admin_id", "id"
        )
    )
    direct_road_counts = road_edges.groupBy("id").agg(
        F.count("*").alias("n_direct_roads"), F.expr("count_if(n_units = 1) AS n_roads")
    )
    vertex_counts = materialise(
        forest.places.selectExpr("id", "head", "1L AS n_units")
        .join(direct_road_counts, "id", "left")
        .fillna(0)
    )
    shared_roads = skew_safe_join(
        road_edges.filter("n_units > 1").drop("n_units"), vertex_counts, "id"
    ).select("id", "head", "road_id")

    exits = forest.bridges.selectExpr("exit AS id", "dst AS head")
    bridge_closure = transitive_closure(forest.bridges).selectExpr("src AS head", "dst")
    reachable_heads = exits.union(
        skew_safe_join(exits, bridge_closure, "head").select("id", "dst")
    ).distinct()
    reachable_roads = [
        shared_roads.drop("head"),
        skew_safe_join(reachable_heads, shared_roads.drop("id"), "head").drop("head"),
    ]
    rollup = forest.gather(
        union_by_name(
            [
                vertex_counts.select("id", "n_units", "n_roads"),
                reachable_heads,
                *reachable_roads,
            ]
        ),
        ["n_units", "n_roads"],
    )

    tree_totals = vertex_counts.groupBy("head").agg(
        F.sum("n_units").alias("n_units"), F.sum("n_roads").alias("n_roads")
    )
    descendant_heads = rollup.filter("head IS NOT NULL").select("id", "head")
    # A vertex on a cycle reaches its own head, and that tree's total already includes the vertex's subtree.
    cycle_vertices = descendant_heads.join(vertex_counts, ["id", "head"], "semi")
    partial_counts = [
        rollup.filter("head IS NULL AND road_id IS NULL").join(
            cycle_vertices, "id", "anti"
        ),
        skew_safe_join(descendant_heads, tree_totals, "head"),
        rollup.filter("road_id IS NOT NULL").selectExpr("id", "1L AS n_roads"),
        vertex_counts.select("id", "n_direct_roads"),
    ]
    agg_exprs = (
        "sum(n_units) - 1 AS n_descendants",
        "sum(n_direct_roads) AS n_direct_roads",
        "sum(n_roads) AS n_roads",
    )
    return union_by_name(partial_counts).groupBy("id").agg(*map(F.expr, agg_exprs))


def check_integrity(graph: Graph) -> DataFrame:
    """Return each vertex's parent count, its nearest country and whether it lies on a cycle.

    In a valid hierarchy every vertex has a ``root_id``, at most one parent and no cycle. The self-loop
    of a mirrored city is expected and is ignored.
    """
    forest = Forest.of(graph.admins, _edges(graph), _IS_ROOT)
    roots = graph.admins.filter(_IS_ROOT)
    tasks = [
        lambda: _find_nearest_roots(forest, roots),
        lambda: _find_cycle_vertices(forest),
    ]
    nearest_roots, cycle_vertices = run_concurrently(roots.sparkSession, tasks)
    return (
        skew_safe_join(forest.places, nearest_roots, "head", "left")
        .join(cycle_vertices.withColumn("on_cycle", F.lit(True)), "id", "left")
        .selectExpr(
            "id",
            "n_parents",
            "depth + hops AS depth",
            "root_id",
            "on_cycle IS NOT NULL AS on_cycle",
        )
    )


def _find_nearest_roots(forest: Forest, roots: DataFrame) -> DataFrame:
    """Return the ``depth`` and ``root_id`` of each ``head`` reachable from a root, advancing one tree per iteration."""
    checkpoint = IterationCheckpoint(roots.sparkSession)
    n_updated = 1
    distances = roots.selectExpr(
        "id AS src", "0 AS depth", "id AS root_id", "true AS is_news"
    )
    while n_updated:
        frontier_edges = skew_safe_join(
            forest.bridges, distances.filter("is_news"), "src"
        )
        new_distances = frontier_edges.selectExpr(
            "dst", "depth + hops + 1", "root_id", "true"
        )
        candidates = distances.withColumn("is_news", F.lit(False)).union(new_distances)
        shortest = candidates.groupBy("src").agg(
            F.expr("min(struct(depth, root_id, is_news)) AS best")
        )
        distances, n_updated = checkpoint.measure(
            shortest.select("src", "best.*"), F.count_if("is_news")
        )
    return distances.selectExpr("src AS head", "depth", "root_id")


def _find_cycle_vertices(forest: Forest) -> DataFrame:
    """Return the vertices on cycles: each exit whose bridge leads back to its own head, plus its in-tree ancestors."""
    bridges = forest.bridges
    with_incoming = bridges.selectExpr("dst AS src").distinct()
    with_outgoing = bridges.selectExpr("src AS dst").distinct()
    candidate_bridges = skew_safe_join(
        skew_safe_join(bridges, with_incoming, "src", "semi"),
        with_outgoing,
        "dst",
        "semi",
    )
    reverse_closure = transitive_closure(candidate_bridges).selectExpr(
        "dst AS src", "src AS dst"
    )
    return forest.gather(
        bridges.join(reverse_closure, ["src", "dst"], "semi").selectExpr("exit AS id")
    )


def _edges(graph: Graph) -> DataFrame:
    return graph.has_child.filter("parent_id != child_id").selectExpr(
        "parent_id AS src", "child_id AS dst"
    )
