"""Exact nearest-neighbour and radius joins that scale near-linearly regardless of spatial skew.

No single grid cell size works when a third of the rows lie in one town, so this uses a packed
Hilbert R-tree: items are sorted along the curve and grouped ``FAN_OUT`` at a time into bounding
boxes, which are grouped recursively. Each probe descends the tree with one equi-join per level,
pruning boxes that are too far away. If ``on`` columns are given, each group gets its own tree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terranest.functions.curve import hilbert_index
from terranest.functions.fragments import clamp
from terranest.functions.sphere import cartesian, chord_length_m, haversine
from terranest.operators.joins import union_by_name
from terranest.operators.ranking import rank_within_group
from terranest.runtime.parallel import repartition_by_key
from terranest.runtime.scratch import (
    materialise_with_aggregate,
    materialise_partitioned,
)

FAN_OUT = 32


@dataclass(frozen=True)
class DistanceMetric:
    """Defines the distance from a probe at ``x``, ``y`` to an item.

    ``ends`` names the coordinate columns of an item's vertices. ``embed`` maps a position into a
    space where Euclidean distance preserves the ordering of ``distance`` and never exceeds it.
    ``rounding`` bounds the floating-point error of both.
    """

    ends: Sequence[tuple[str, str]]
    embed: Callable[[str, str], Sequence[str]]
    distance: str
    rounding: float

    @property
    def axes(self) -> range:
        return range(len(self.embed("x", "y")))


_PROJECTION_FRACTION = clamp(
    "coalesce(try_divide((x - ax) * (bx - ax) + (y - ay) * (by - ay), pow(bx - ax, 2) + pow(by - ay, 2)), 0d)"
)
SEGMENTS_IN_PLANE = DistanceMetric(
    ends=[("ax", "ay"), ("bx", "by")],
    embed=lambda x, y: (x, y),
    distance=f"hypot(x - ax - (bx - ax) * {_PROJECTION_FRACTION}, y - ay - (by - ay) * {_PROJECTION_FRACTION})",
    rounding=1e-12,
)
POINTS_ON_SPHERE = DistanceMetric(
    ends=[("ax", "ay")],
    embed=cartesian,
    distance=haversine("x", "y", "ax", "ay"),
    rounding=1e-7,
)


def nearest(
    probes: DataFrame,
    items: DataFrame,
    metric: DistanceMetric,
    *,
    key: Sequence[str],
    on: Sequence[str] = (),
    within: float = float("inf"),
    tie: float = 0.0,
) -> DataFrame:
    """Return the nearest ``item`` and its ``distance`` for each probe with an item no farther than ``within``.

    ``key`` identifies a probe. Items within ``tie`` of the minimum distance are tied, and the lowest ``item`` is chosen.
    """
    coordinate_cols = [
        coordinate for endpoint in metric.ends for coordinate in endpoint
    ]
    tree = _BoxTree.build(
        items.groupBy(*on, *coordinate_cols).agg(F.min("item").alias("item")),
        metric,
        on,
    )
    tolerance = f"{tie + metric.rounding}d"
    probe_window = Window.partitionBy(*key)

    # A box's representative point lies on one of its items, so it gives an upper bound on the nearest distance.
    representative_distance = _euclidean_norm(
        f"box._at{axis} - _p{axis}" for axis in metric.axes
    )
    frontier = tree.enter(repartition_by_key(probes, *key)).withColumn(
        "_bound", F.lit(within)
    )
    for boxes in tree.levels:
        upper_bound = F.expr(
            f"least(_bound, array_min(transform(_boxes, box -> {representative_distance})))"
        )
        frontier = (
            tree.open(frontier.join(boxes, tree.link).withColumn("_bound", upper_bound))
            .selectExpr(*frontier.columns, f"{tree.gap} AS _gap")
            .filter(f"_gap <= _bound + {tolerance}")
            .withColumn("_bound", F.min("_bound").over(probe_window))
            .filter(f"_gap <= _bound + {tolerance}")
            .drop("_gap")
        )
    candidates = (
        frontier.join(tree.items, tree.link)
        .filter(f"{tree.gap} <= _bound + {tolerance}")
        .selectExpr(*key, "item", f"{metric.distance} AS distance")
        .withColumn("_least", F.min("distance").over(probe_window))
        .filter(F.col("distance") <= F.least(F.col("_least") + tie, F.lit(within)))
    )
    return (
        candidates.groupBy(*key)
        .agg(F.expr("min(struct(item, distance)) AS best"))
        .select(*key, "best.*")
    )


def count_within_radius(
    probes: DataFrame,
    items: DataFrame,
    radius_m: float,
    *,
    key: Sequence[str],
    on: Sequence[str] = (),
) -> DataFrame:
    """Return the count ``n_items`` and lowest ``item`` for each probe with points within ``radius_m`` on the sphere.

    Boxes entirely within the radius contribute their pre-aggregated counts, so even in dense areas
    only boxes on the circle's boundary are expanded.
    """
    positions = items.groupBy(*on, "ax", "ay").agg(
        F.min("item").alias("item"), F.count("*").alias("n_items")
    )
    metric = POINTS_ON_SPHERE
    tree = _BoxTree.build(positions, metric, on)
    inner_radius, outer_radius = (
        f"{chord_length_m(radius_m) + sign * metric.rounding}d" for sign in (-1, 1)
    )

    frontier, matches = tree.enter(probes), []
    for boxes in tree.levels:
        candidates = tree.open(frontier.join(boxes, tree.link)).filter(
            f"{tree.gap} <= {outer_radius}"
        )
        matches.append(candidates.filter(f"{tree.span} <= {inner_radius}"))
        frontier = candidates.filter(f"{tree.span} > {inner_radius}").select(
            *frontier.columns
        )
    is_within_radius = f"{tree.gap} <= {outer_radius} AND ({tree.gap} <= {inner_radius} OR {metric.distance} <= {radius_m}d)"
    matches.append(frontier.join(tree.items, tree.link).filter(is_within_radius))
    return (
        union_by_name(df.select(*key, "item", "n_items") for df in matches)
        .groupBy(*key)
        .agg(F.min("item").alias("item"), F.sum("n_items").alias("n_items"))
    )


@dataclass(frozen=True)
class _BoxTree:
    """A packed R-tree: ``items`` keyed by leaf ``_node``, and root-first ``levels`` of internal nodes' ``_boxes``.

    On each axis, an item or box has bounds ``_lo`` and ``_hi`` and a representative point ``_at``.
    A probe's coordinate is ``_p``.
    """

    items: DataFrame
    levels: list[DataFrame]
    metric: DistanceMetric
    link: list[str]

    @classmethod
    def build(
        cls, items: DataFrame, metric: DistanceMetric, on: Sequence[str]
    ) -> _BoxTree:
        midpoint = (
            f"({' + '.join(coordinates)}) / {len(metric.ends)}"
            for coordinates in zip(*metric.ends)
        )
        ranked = rank_within_group(
            items.withColumn("_place", hilbert_index(*midpoint)),
            on,
            ["_place", "item"],
            "_rank",
        )
        bounds = []
        for axis, values in enumerate(
            zip(*(metric.embed(*endpoint) for endpoint in metric.ends))
        ):
            endpoints = f"{values[0]}, {values[-1]}"
            bounds += [
                f"least({endpoints}) AS _lo{axis}",
                f"greatest({endpoints}) AS _hi{axis}",
                f"{values[0]} AS _at{axis}",
            ]
        packed, max_group_size = materialise_with_aggregate(
            ranked.selectExpr(
                *items.columns, "_rank", f"(_rank - 1) div {FAN_OUT} AS _node", *bounds
            ),
            F.max("_rank"),
        )
        height = 0
        while FAN_OUT ** (height + 1) < (max_group_size or 0):
            height += 1
        root, *lower_levels = [*_build_levels(packed, height, metric, on), packed]
        # Without groups every probe joins the same root, which has at most FAN_OUT entries, so broadcast it.
        *levels, leaves = root if on else F.broadcast(root), *lower_levels
        return cls(leaves, levels, metric, [*on, "_node"])

    def enter(self, probes: DataFrame) -> DataFrame:
        """Assign probes to the root node and add their embedded coordinates."""
        embedded = (
            f"{value} AS _p{axis}"
            for axis, value in enumerate(self.metric.embed("x", "y"))
        )
        # A literal would be constant-folded out of the join condition, resulting in a nested loop join.
        return probes.selectExpr("*", *embedded, "explode(array(0L)) AS _node")

    def open(self, nodes: DataFrame) -> DataFrame:
        """Explode each node into one row per child box."""
        return nodes.drop("_node").selectExpr("*", "inline(_boxes)").drop("_boxes")

    @property
    def gap(self) -> str:
        """SQL for the minimum Euclidean distance from a probe to a box."""
        return _euclidean_norm(
            f"greatest(_lo{axis} - _p{axis}, _p{axis} - _hi{axis}, 0d)"
            for axis in self.metric.axes
        )

    @property
    def span(self) -> str:
        """SQL for the maximum Euclidean distance from a probe to a box."""
        return _euclidean_norm(
            f"greatest(_p{axis} - _lo{axis}, _hi{axis} - _p{axis})"
            for axis in self.metric.axes
        )


def _build_levels(
    items: DataFrame, height: int, metric: DistanceMetric, on: Sequence[str]
) -> list[DataFrame]:
    """Build the bounding boxes of all levels in one pass, grouped by parent node. The root level comes first."""
    if not height:
        return []
    subtree_sizes = [FAN_OUT**level for level in range(height, 0, -1)]
    aggregates = {
        "item": "min(item)",
        "n_items": "sum(n_items)" if "n_items" in items.columns else "count(*)",
    }
    # Use the middle item in curve order as a box's central representative. The offset prevents ties.
    offset_from_middle = "abs((_rank - 1) % _size * 4 - _size * 2 + 1)"
    for axis in metric.axes:
        aggregates[f"_lo{axis}"], aggregates[f"_hi{axis}"] = (
            f"min(_lo{axis})",
            f"max(_hi{axis})",
        )
        aggregates[f"_at{axis}"] = f"min_by(_at{axis}, {offset_from_middle})"
    nodes = (
        items.withColumn(
            "_size",
            F.expr(
                f"explode(array({', '.join(f'{size}L' for size in subtree_sizes)}))"
            ),
        )
        .withColumn("_node", F.expr("(_rank - 1) div _size"))
        .groupBy(*on, "_size", "_node")
        .agg(
            *(
                F.expr(f"{aggregate} AS {name}")
                for name, aggregate in aggregates.items()
            )
        )
        .select(*on, "_size", F.struct("_node", *aggregates).alias("_box"))
        .groupBy(*on, "_size", F.expr(f"_box._node div {FAN_OUT} AS _node"))
        .agg(F.collect_list("_box").alias("_boxes"))
    )
    return materialise_partitioned(nodes, "_size", subtree_sizes)


def _euclidean_norm(components: Iterable[str]) -> str:
    return f"sqrt({' + '.join(f'pow({component}, 2)' for component in components)})"
