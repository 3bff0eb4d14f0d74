"""Repair boundaries that the import drops because of an unclosed ring.

A single missing border segment drops a unit and all its descendants. The dangling endpoints of each
affected relation are paired using these methods, most reliable first:

1. borrow a border way that connects two of them but is not listed as a member;
2. drop a member that only dangles from a ring or cuts across it;
3. bridge the remaining gaps with straight lines, nearest endpoints first.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terranest.extract.assembly import (
    close_rings,
    count_line_endpoints,
    get_member_lines,
    way_lines,
    filter_member_ways,
)
from terranest.extract.features import (
    IS_ADMINISTRATIVE,
    to_boundaries,
    filter_boundary_relations,
)
from terranest.functions.geometry import LINE, planar_area, planar_length
from terranest.levels import ANCESTOR_COLUMNS
from terranest.operators.joins import skew_safe_join, union_by_name
from terranest.runtime.scratch import materialise
from terranest.sources.tables import Elements

MAX_BRIDGED_SHARE = 0.45
IS_REPAIRED = "status = 'repaired'"

_LINE_COLUMNS = ["id", "way_id", "first_node", "last_node", "vertices"]
_REPAIR_METHODS = ("borrowed", "dropped", "bridged")


def repair_boundaries(
    elements: Elements, max_bridged_share: float = MAX_BRIDGED_SHARE
) -> DataFrame:
    """Return an ``osm_boundaries`` row for each relation with an unclosed ring, with line counts per repair method.

    ``bridged_share`` is the fraction of the border that is synthetic. ``status`` is ``repaired``, or
    the reason the boundary needs a manual fix and has a null ``geom``: ``no_area`` if it encloses no
    area, or ``too_open`` if the synthetic fraction exceeds ``max_bridged_share``.
    """
    relations = filter_boundary_relations(elements.relations)
    border_ways = filter_member_ways(
        elements.relations.filter(IS_ADMINISTRATIVE), elements.ways
    )
    lines = way_lines(
        border_ways.unionByName(elements.ways.filter(IS_ADMINISTRATIVE)), elements.nodes
    )
    lines = materialise(lines.drop("tags", "nodes"))
    dangling_ends = materialise(
        count_line_endpoints(get_member_lines(relations, lines)).filter(
            "n_ends % 2 = 1"
        )
    )
    open_relations = relations.join(dangling_ends, "id", "semi").dropDuplicates(["id"])
    members = materialise(get_member_lines(open_relations, lines))

    connecting_ways = materialise(_find_connecting_ways(dangling_ends, lines, members))
    matched_ends = connecting_ways.selectExpr(
        "id", "explode(array(first_node, last_node)) AS node"
    )
    unmatched_ends = dangling_ends.join(matched_ends, ["id", "node"], "anti")
    repairs = materialise(
        union_by_name([connecting_ways, _build_bridges(unmatched_ends)])
    )
    repaired_lines = union_by_name(
        [
            members.join(connecting_ways, ["id", "way_id"], "anti"),
            repairs.filter("means != 'dropped'"),
        ]
    )

    summary = repairs.groupBy("id").agg(
        *(
            F.expr(f"int(count_if(means = '{method}')) AS n_{method}")
            for method in _REPAIR_METHODS
        ),
        F.sum(_line_length() * F.expr("int(means = 'bridged')")).alias("bridged"),
    )
    areas = (
        open_relations.select("id", "tags")
        .join(summary, "id")
        .join(close_rings(repaired_lines.select(*_LINE_COLUMNS)), "id", "left")
    )
    areas = areas.withColumns(
        {
            "bridged_share": F.try_divide("bridged", planar_length()),
            "area": planar_area(),
        }
    )
    status_expr = f"IF(area > 0, IF(bridged_share <= {max_bridged_share}d, 'repaired', 'too_open'), 'no_area')"
    with_status = areas.withColumn("status", F.expr(status_expr)).withColumn(
        "geom", F.expr(f"IF({IS_REPAIRED}, geom, NULL)")
    )
    return to_boundaries(
        with_status,
        "status",
        *(f"n_{method}" for method in _REPAIR_METHODS),
        "bridged_share",
    )


def with_hierarchy_impact(repaired: DataFrame, chains: DataFrame) -> DataFrame:
    """Add whether each repaired boundary now appears in the hierarchy's ``chains``, and its descendant count."""
    impact = (
        chains.selectExpr(
            "id AS unit_id", f"explode(array(id, {', '.join(ANCESTOR_COLUMNS)})) AS id"
        )
        .join(repaired, "id", "semi")
        .groupBy("id")
        .agg(
            F.lit(True).alias("in_hierarchy"),
            (F.count_distinct("unit_id") - 1).alias("n_descendants"),
        )
    )
    return repaired.join(impact, "id", "left").fillna(
        {"in_hierarchy": False, "n_descendants": 0}
    )


def _find_connecting_ways(
    dangling_ends: DataFrame, lines: DataFrame, members: DataFrame
) -> DataFrame:
    """Find ways to borrow or drop that connect two dangling endpoints of a relation.

    A way must rank first at both endpoints: borrowing is preferred to dropping, then the shortest way.
    """
    ways = lines.selectExpr(
        "id AS way_id", "first_node", "last_node", f"{LINE} AS vertices"
    )
    candidates = (
        skew_safe_join(
            ways,
            dangling_ends.selectExpr("id", "node AS first_node", "n_ends AS at_first"),
            "first_node",
        )
        .join(
            dangling_ends.selectExpr("id", "node AS last_node", "n_ends AS at_last"),
            ["id", "last_node"],
        )
        .join(
            members.selectExpr("id", "way_id", "'dropped' AS means"),
            ["id", "way_id"],
            "left",
        )
        .filter(
            "first_node != last_node AND (means IS NULL OR greatest(at_first, at_last) > 1)"
        )
        .fillna("borrowed", "means")
    )
    is_best_at_end = (
        F.row_number().over(
            Window.partitionBy("id", "node").orderBy("means", _line_length(), "way_id")
        )
        == 1
    )
    return (
        candidates.withColumn("node", F.expr("explode(array(first_node, last_node))"))
        .withColumn("is_best", is_best_at_end)
        .groupBy(*_LINE_COLUMNS, "means")
        .agg(F.bool_and("is_best").alias("is_best"))
        .filter("is_best")
        .drop("is_best")
    )


def _line_length() -> Column:
    return planar_length("array(array(vertices))")


def _build_bridges(dangling_ends: DataFrame) -> DataFrame:
    ends_by_relation = dangling_ends.groupBy("id").agg(
        F.expr("sort_array(collect_list(struct(node, vertex))) AS ends")
    )
    return (
        ends_by_relation.mapInArrow(_pair_dangling_ends, ends_by_relation.schema)
        .selectExpr(
            "id",
            "ends[0].node AS first_node",
            "ends[1].node AS last_node",
            "ends.vertex AS vertices",
        )
        .withColumn("means", F.lit("bridged"))
    )


def _pair_dangling_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair each relation's dangling endpoints, using a nearest-neighbour chain to find mutual nearest neighbours."""
    for batch in batches:
        pairs = []
        for relation in batch.to_pylist():
            ends = relation["ends"]
            points = np.array(
                [complex(end["vertex"]["x"], end["vertex"]["y"]) for end in ends]
            )
            unpaired, chain = np.ones(len(ends), bool), []
            while unpaired.any():
                chain = chain or [int(unpaired.argmax())]
                distances = np.where(
                    unpaired, np.abs(points - points[chain[-1]]), np.inf
                )
                distances[chain[-1]] = np.inf
                if len(chain) > 1 and distances[chain[-2]] == distances.min():
                    pair, chain = chain[-2:], chain[:-2]
                    unpaired[pair] = False
                    pairs.append(
                        {"id": relation["id"], "ends": [ends[i] for i in pair]}
                    )
                else:
                    chain.append(int(distances.argmin()))
        yield pa.RecordBatch.from_pylist(pairs, batch.schema)
