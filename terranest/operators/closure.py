"""Transitive closure of a directed graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terranest.operators.joins import skew_safe_join
from terranest.runtime.scratch import IterationCheckpoint


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return ``src``, ``dst`` and the minimum ``hops`` for each reachable pair; a cycle pairs a vertex with itself.

    Each iteration doubles the search depth, extending only the pairs whose distance equals the
    previous depth limit. A path of a thousand edges therefore takes ten iterations.
    """
    checkpoint = IterationCheckpoint(edges.sparkSession)
    paths, max_hops = checkpoint.measure(
        edges.selectExpr("src", "dst", "1 AS hops").distinct(), F.max("hops")
    )
    depth = 1
    while max_hops == depth:
        frontier = paths.filter(f"hops = {depth}").selectExpr(
            "src AS origin", "dst AS src"
        )
        extended_paths = skew_safe_join(paths, frontier, "src").selectExpr(
            "origin", "dst", f"hops + {depth}"
        )
        shortest_paths = (
            paths.union(extended_paths)
            .groupBy("src", "dst")
            .agg(F.min("hops").alias("hops"))
        )
        paths, max_hops = checkpoint.measure(shortest_paths, F.max("hops"))
        depth *= 2
    return paths
