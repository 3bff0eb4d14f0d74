"""Single-linkage clustering of points on the sphere.

Space is partitioned into cubes small enough that all points in a cube are neighbours, so a dense
area collapses to one vertex and its pairs are never enumerated. Each cube is represented by its
lowest-id point (``witness``). Points are compared with the representatives of nearby cubes, and an
exact nearest-neighbour search runs only for pairs of cubes that this leaves unlinked.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terranest.functions.sphere import cartesian, chord_length_m, distance_m
from terranest.operators.box_tree import POINTS_ON_SPHERE, nearest
from terranest.operators.components import connected_components
from terranest.operators.joins import skew_safe_join
from terranest.runtime.scratch import materialise, materialise_with_count

_AXES = ["u", "v", "w"]


def cluster_points(points: DataFrame, radius_m: float) -> DataFrame:
    """Add ``cluster_id`` to points (``id``, ``x``, ``y``): the lowest id reachable in hops of at most ``radius_m``."""
    members, cubes = _assign_to_cubes(
        points, side=0.999 * chord_length_m(radius_m) / math.sqrt(3)
    )
    candidates = _join_nearby_cubes(
        members, cubes, reach=chord_length_m(radius_m) + POINTS_ON_SPHERE.rounding
    )
    is_linked = distance_m("x", "y", "witness.x", "witness.y") <= radius_m
    candidates = materialise(
        candidates.select("src", "dst", "id", "x", "y", is_linked.alias("is_linked"))
    )

    edges = candidates.filter("is_linked").select("src", "dst").distinct()
    unresolved, n_unresolved = materialise_with_count(
        skew_safe_join(candidates, edges, ["src", "dst"], "anti")
    )
    if n_unresolved:
        targets = members.selectExpr("src AS dst", "id AS item", "x AS ax", "y AS ay")
        targets = skew_safe_join(
            targets, unresolved.select("dst").distinct(), "dst", "semi"
        )
        matches = nearest(
            unresolved,
            targets,
            POINTS_ON_SPHERE,
            key=["id", "src", "dst"],
            on=["dst"],
            within=radius_m,
        )
        edges = edges.union(matches.select("src", "dst"))

    labelled = skew_safe_join(
        members, connected_components(edges).toDF("src", "component"), "src", "left"
    )
    return labelled.selectExpr(
        *points.columns, "coalesce(component, src) AS cluster_id"
    )


def _assign_to_cubes(points: DataFrame, side: float) -> tuple[DataFrame, DataFrame]:
    """Return the points with their cube id (``src``), and the cubes (``dst``) with their representative and point bounds."""
    embedded = points.withColumns(
        {axis: F.expr(value) for axis, value in zip(_AXES, cartesian("x", "y"))}
    )
    cube_keys = {f"cube_{axis}": F.floor(F.col(axis) / side) for axis in _AXES}
    embedded = embedded.withColumns(cube_keys)
    bounds = [
        F.expr(f"{func}({axis}) AS {func}_{axis}")
        for axis in _AXES
        for func in ("min", "max")
    ]
    representative = F.expr("min_by(struct(x, y), id) AS witness")
    cubes = materialise(
        embedded.groupBy(*cube_keys).agg(
            F.min("id").alias("dst"), representative, *bounds
        )
    )
    members = skew_safe_join(
        embedded, cubes.selectExpr(*cube_keys, "dst AS src"), list(cube_keys)
    )
    return members.drop(*cube_keys), cubes.drop(*cube_keys)


def _join_nearby_cubes(members: DataFrame, cubes: DataFrame, reach: float) -> DataFrame:
    """Join each point to the higher-id cubes whose bounds are within ``reach``, using coarser grid blocks as the join key."""

    def block_index(coordinate: str) -> str:
        return f"floor(({coordinate}) / {2 * reach}d)"

    for axis in _AXES:
        block_range = f"sequence({block_index(f'min_{axis} - {reach}d')}, {block_index(f'max_{axis} + {reach}d')})"
        cubes = cubes.withColumn(f"block_{axis}", F.expr(f"explode({block_range})"))
        members = members.withColumn(f"block_{axis}", F.expr(block_index(axis)))
    squared_distance = " + ".join(
        f"pow(greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0d), 2)"
        for axis in _AXES
    )
    pairs = members.join(cubes.hint("merge"), [f"block_{axis}" for axis in _AXES])
    return pairs.filter(f"src < dst AND sqrt({squared_distance}) <= {reach}d")
