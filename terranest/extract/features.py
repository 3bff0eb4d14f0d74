"""Extract boundaries, places and roads from OSM elements and assign their ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terranest.extract.assembly import (
    build_relation_areas,
    way_lines,
    filter_member_ways,
)
from terranest.functions.geometry import LINE, point
from terranest.operators.joins import union_by_name
from terranest.runtime.scratch import materialise
from terranest.sources.tables import Elements, Features

# Tables that mix element types store a node as id, a way as -id and a relation as -id - 10^17.
RELATION_ID_OFFSET = 10**17

IS_ADMINISTRATIVE = "tags['boundary'] = 'administrative'"
IS_PLACE = "tags['place'] IS NOT NULL"
IS_ROAD = "tags['highway'] IS NOT NULL"

# Matches a decimal number; the groups capture the integer part, the fraction and the exponent.
_DECIMAL_PATTERN = (
    r"\A *[+-]?(?=\.?[0-9])([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))? *\z"
)


def boundary_id(relation_id: str = "id") -> Column:
    """Convert a relation id to its boundary id. The conversion is its own inverse."""
    return F.expr(f"-{relation_id} - {RELATION_ID_OFFSET}")


def parse_admin_level(tag_value: str = "tags['admin_level']") -> Column:
    """Parse a decimal string as an admin level, or return null if its value is not a 32-bit integer.

    The integer check uses the digits, because a double would round 4.00000000000000001 to 4.
    """
    integer_part, fraction, exponent = (
        f"regexp_extract({tag_value}, r'{_DECIMAL_PATTERN}', {group})"
        for group in (1, 2, 3)
    )
    digit_count = f"length(trim(TRAILING '0' FROM concat({integer_part}, {fraction})))"
    point_position = (
        f"length({integer_part}) + coalesce(try_cast({exponent} AS double), 0)"
    )
    is_integer = f"{tag_value} RLIKE r'{_DECIMAL_PATTERN}' AND {digit_count} <= greatest({point_position}, 0)"
    return F.expr(
        f"IF({is_integer}, try_cast(try_cast({tag_value} AS double) AS int), NULL)"
    )


def filter_boundary_relations(relations: DataFrame) -> DataFrame:
    """Return the relations tagged as administrative boundaries with a valid admin level."""
    return relations.filter(IS_ADMINISTRATIVE).filter(parse_admin_level().isNotNull())


def extract_boundaries(elements: Elements, lines: DataFrame | None = None) -> DataFrame:
    """Build ``osm_boundaries`` from the administrative relations with a valid admin level and closed rings."""
    relations = filter_boundary_relations(elements.relations)
    if lines is None:
        lines = way_lines(filter_member_ways(relations, elements.ways), elements.nodes)
    return to_boundaries(build_relation_areas(relations, lines))


def to_boundaries(areas: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert relation areas to the ``osm_boundaries`` schema, followed by any ``extra_cols``."""
    return areas.select(
        boundary_id().alias("id"),
        parse_admin_level().alias("hierarchy_level"),
        *_tags_to_columns("name"),
        "tags",
        "geom",
        *extra_cols,
    )


def build_road_lines(elements: Elements) -> DataFrame:
    """Return the ``way_lines`` of all ways with a ``highway`` tag."""
    return way_lines(elements.ways.filter(IS_ROAD), elements.nodes)


def extract_roads(elements: Elements, lines: DataFrame | None = None) -> DataFrame:
    """Build ``osm_roads`` from every ``highway`` way that forms a line, named or not. Closed ways remain lines."""
    lines = build_road_lines(elements) if lines is None else lines.filter(IS_ROAD)
    return lines.select(
        "id", *_tags_to_columns("highway", "name", "ref"), "tags", "geom"
    )


def extract_node_places(nodes: DataFrame) -> DataFrame:
    """Return the nodes with a ``place`` tag as points."""
    places = nodes.filter(IS_PLACE).dropDuplicates(["id"])
    return places.select(
        "id",
        *_tags_to_columns("place", "name"),
        "tags",
        point("lon", "lat").alias("geom"),
    )


def extract_way_places(
    elements: Elements, lines: DataFrame | None = None, keep_open: bool = True
) -> DataFrame:
    """Return the ways with a ``place`` tag as areas if they enclose one, else as lines (only if ``keep_open``)."""
    lines = (
        way_lines(elements.ways.filter(IS_PLACE), elements.nodes)
        if lines is None
        else lines.filter(IS_PLACE)
    )
    kind = F.expr(f"IF(first_node = last_node AND size({LINE}) >= 4, 'area', 'line')")
    places = lines.select(
        F.expr("-id AS id"),
        *_tags_to_columns("place", "name"),
        "tags",
        F.col("geom").withField("kind", kind).alias("geom"),
    )
    return places if keep_open else places.filter("geom.kind = 'area'")


def extract_places(elements: Elements, lines: DataFrame | None = None) -> DataFrame:
    """Build ``osm_places`` as the union of node places and way places."""
    return extract_node_places(elements.nodes).unionByName(
        extract_way_places(elements, lines)
    )


def extract_features(elements: Elements) -> Features:
    """Build all three feature tables from a single join of the nodes with only the required ways."""
    boundary_ways = filter_member_ways(
        filter_boundary_relations(elements.relations), elements.ways
    )
    is_road_or_place = f"{IS_ROAD} OR {IS_PLACE}"
    required_ways = elements.ways.filter(is_road_or_place).unionByName(
        boundary_ways.filter(f"NOT ({is_road_or_place})")
    )
    lines = materialise(way_lines(required_ways, elements.nodes).drop("nodes"))
    return Features(
        *(
            extract(elements, lines)
            for extract in (extract_boundaries, extract_places, extract_roads)
        )
    )


def list_features(features: Features) -> DataFrame:
    """Union the three feature tables into a common schema for review."""
    table_specific_columns = (
        ["hierarchy_level"],
        ["place AS category"],
        ["highway AS category", "ref"],
    )
    all_features = union_by_name(
        table.selectExpr(
            f"'{name}' AS table_name", "id", "name", "tags", "geom", *columns
        )
        for (name, table), columns in zip(
            features.by_name().items(), table_specific_columns
        )
    )
    return all_features.selectExpr(
        "table_name",
        "id",
        "hierarchy_level",
        "category",
        "name",
        "ref",
        "size(tags) AS n_tags",
        "geom.kind",
        "geom",
    )


def _tags_to_columns(*keys: str) -> list[Column]:
    return [F.expr(f"tags['{key}'] AS {key}") for key in keys]
