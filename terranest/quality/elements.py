"""Quality reports on decoded OSM elements: broken references, import rejects, tags and edit activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terranest.extract.assembly import (
    count_line_endpoints,
    get_member_lines,
    way_lines,
    filter_member_ways,
)
from terranest.extract.features import (
    IS_ADMINISTRATIVE,
    IS_ROAD,
    boundary_id,
    extract_boundaries,
    parse_admin_level,
)
from terranest.functions.anchors import area_anchor
from terranest.functions.time import DAY_MICROS, utc_date
from terranest.operators.containment import containment_join
from terranest.operators.joins import skew_safe_join, union_by_name
from terranest.runtime.parallel import repartition_if_few_files
from terranest.runtime.scratch import materialise
from terranest.sources.tables import ELEMENT_TYPES, Elements


def find_broken_references(elements: Elements) -> DataFrame:
    """Return the ways and relations that reference missing elements, with missing counts per element type."""
    way_refs = elements.ways.selectExpr(
        "'way' AS element_type", "id", "array_distinct(refs) AS listed"
    ).selectExpr(
        "element_type",
        "id",
        "size(listed) AS n_references",
        "'node' AS type",
        "explode(listed) AS ref",
    )
    relation_refs = elements.relations.selectExpr(
        "'relation' AS element_type",
        "id",
        "array_distinct(transform(members, m -> struct(m.type, m.ref))) AS listed",
    ).selectExpr("element_type", "id", "size(listed)", "inline(listed)")
    existing_keys = (
        elements.stacked().selectExpr("id AS ref", "element_type AS type").distinct()
    )
    return (
        skew_safe_join(
            way_refs.union(relation_refs), existing_keys, ["ref", "type"], "anti"
        )
        .distinct()
        .groupBy("element_type", "id", "n_references")
        .agg(
            *(
                F.expr(
                    f"int(count_if(type = '{element_type}')) AS missing_{element_type}s"
                )
                for element_type in ELEMENT_TYPES
            )
        )
    )


def find_rejected_boundaries(elements: Elements) -> DataFrame:
    """Return the administrative relations that produce no boundary, with the first applicable reason.

    The ``reason`` is ``no_level``, ``bad_level``, ``no_ways`` (no member has a line geometry) or
    ``open_ring``. ``n_loose_ends`` counts the dangling endpoints, which are the nodes at which a
    mapper would have to close a ring.
    """
    relations = elements.relations.filter(IS_ADMINISTRATIVE)
    member_lines = get_member_lines(
        relations,
        way_lines(filter_member_ways(relations, elements.ways), elements.nodes),
    )
    dangling_counts = (
        count_line_endpoints(member_lines)
        .groupBy("id")
        .agg(F.expr("int(sum(n_ends % 2)) AS n_loose_ends"))
    )
    reason = """CASE WHEN admin_level IS NULL THEN 'no_level'
                     WHEN level IS NULL THEN 'bad_level'
                     WHEN n_loose_ends IS NULL THEN 'no_ways'
                     WHEN n_loose_ends > 0 THEN 'open_ring' END AS reason"""
    return (
        relations.select(
            "id", "tags.name", "tags.admin_level", parse_admin_level().alias("level")
        )
        .distinct()
        .join(dangling_counts, "id", "left")
        .selectExpr(
            "id AS relation_id",
            "name",
            "admin_level",
            reason,
            "coalesce(n_loose_ends, 0) AS n_loose_ends",
        )
        .filter("reason IS NOT NULL")
    )


def validate_subareas(elements: Elements) -> DataFrame:
    """Check that each declared ``subarea`` exists, has a deeper level than its parent and lies inside it.

    The hierarchy is built without these declarations, so a mismatch indicates an error in one of the
    two. The ``status`` is the first of ``missing``, ``not_imported``, ``level_order``, ``outside`` and
    ``ok`` that applies.
    """
    boundaries = materialise(
        extract_boundaries(elements).select(
            boundary_id().alias("id"), "hierarchy_level", "geom"
        )
    )
    parents = boundaries.toDF("parent_relation", "parent_level", "geom")
    subareas_sql = "explode(filter(members, m -> m.type = 'relation' AND m.role = 'subarea').ref) AS child_relation"
    declared_subareas = elements.relations.selectExpr(
        "id AS parent_relation", subareas_sql
    ).distinct()
    children = (
        elements.relations.selectExpr("id", "true AS is_present")
        .distinct()
        .join(boundaries.select("id", "hierarchy_level", area_anchor()), "id", "left")
        .withColumnRenamed("id", "child_relation")
    )
    pairs = declared_subareas.join(parents.drop("geom"), "parent_relation")
    pairs = materialise(skew_safe_join(pairs, children, "child_relation", "left"))

    pair_key = ["parent_relation", "child_relation"]
    parent_areas = parents.selectExpr("parent_relation", "true AS is_inside", "geom")
    status = """CASE WHEN is_present IS NULL THEN 'missing'
                     WHEN hierarchy_level IS NULL THEN 'not_imported'
                     WHEN hierarchy_level <= parent_level THEN 'level_order'
                     WHEN is_inside IS NULL THEN 'outside'
                     ELSE 'ok' END AS status"""
    return containment_join(
        pairs, parent_areas, "left", key=pair_key, on=["parent_relation"]
    ).selectExpr(*pair_key, status)


def profile_tags(elements: Elements) -> DataFrame:
    """Compute the frequency, distinct value count and most common value per element type and tag key."""
    all_elements = elements.stacked()
    # One row per element type, so it is always small enough to broadcast.
    totals = all_elements.groupBy("element_type").agg(
        F.count_distinct("id").alias("total")
    )
    return (
        all_elements.selectExpr(
            "element_type", "id", "explode(tags) AS (tag_key, value)"
        )
        .distinct()
        .groupBy("element_type", "tag_key", "value")
        .count()
        .groupBy("element_type", "tag_key")
        .agg(
            F.expr("sum(count) AS n_elements"),
            F.expr("count(*) AS n_values"),
            F.expr("min(struct(-count, value)).value AS top_value"),
            F.expr("max(count) AS top_count"),
        )
        .join(F.broadcast(totals), "element_type")
        .selectExpr(
            "element_type",
            "tag_key",
            "n_elements",
            "n_elements / total AS share",
            "n_values",
            "top_value",
            "top_count",
        )
    )


def summarise_contributors(elements: Elements) -> DataFrame:
    """Summarise the elements last edited by each account: counts, first and last edit time, and active days."""
    count_conditions = {
        **{
            f"n_{element_type}s": f"element_type = '{element_type}'"
            for element_type in ELEMENT_TYPES
        },
        "n_roads": "element_type = 'way' AND is_feature",
        "n_boundaries": "element_type = 'relation' AND is_feature",
    }
    edits = union_by_name(
        df.selectExpr(
            f"'{element_type}' AS element_type",
            "id",
            "uid",
            "edited_at",
            f"{is_feature} AS is_feature",
        )
        for (element_type, df), is_feature in zip(
            elements.by_type().items(), ("false", IS_ROAD, IS_ADMINISTRATIVE)
        )
    )
    daily_stats = (
        edits.filter("uid IS NOT NULL")
        .distinct()
        .groupBy("uid", utc_date("edited_at"))
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            ),
            F.min("edited_at").alias("first_edit"),
            F.max("edited_at").alias("last_edit"),
        )
    )
    return daily_stats.groupBy("uid").agg(
        *(F.sum(name).alias(name) for name in count_conditions),
        F.min("first_edit").alias("first_edit"),
        F.max("last_edit").alias("last_edit"),
        F.count("*").alias("n_days"),
    )


def compute_unit_freshness(elements: Elements, recent_days: int = 365) -> DataFrame:
    """Count the nodes strictly inside each boundary, their distinct accounts and their recent edits.

    An edit is recent if it is within ``recent_days`` of the latest node edit in the dataset, so the
    result does not depend on the run date.
    """
    areas = materialise(
        extract_boundaries(elements).select("id", "hierarchy_level", "geom")
    )
    nodes = elements.nodes.dropDuplicates(["id"]).selectExpr(
        "lon AS x", "lat AS y", "uid", "edited_at"
    )
    latest_edit_micros = elements.nodes.select(
        F.max(F.unix_micros("edited_at"))
    ).scalar()
    is_recent = (
        F.unix_micros("edited_at") >= latest_edit_micros - recent_days * DAY_MICROS
    )
    activity = (
        containment_join(repartition_if_few_files(nodes), areas.drop("hierarchy_level"))
        .groupBy("id", "uid")
        .agg(
            F.count("*").alias("n"),
            F.count_if(is_recent).alias("recent"),
            F.max("edited_at").alias("latest"),
        )
        .groupBy("id")
        .agg(
            F.sum("n").alias("n_nodes"),
            F.count("uid").alias("n_accounts"),
            F.sum("recent").alias("n_recent"),
            F.max("latest").alias("last_edit"),
        )
    )
    return (
        areas.drop("geom")
        .join(activity, "id", "left")
        .fillna(0, ["n_nodes", "n_accounts", "n_recent"])
    )
