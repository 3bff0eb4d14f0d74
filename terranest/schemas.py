"""Explicit schemas for the stored tables. Schema inference is never used."""

from terranest.levels import ANCESTOR_COLUMNS, LEVELS, LOCALITY, UNIT_COLUMNS

# Parts are nested as polygons, rings and vertices. Ring 0 of a polygon is its shell and later rings
# are holes; rings end with their first vertex. A line or a point is one part with one open ring.
PARTS_TYPE = "array<array<array<struct<x: double, y: double>>>>"
GEOM_TYPE = f"struct<kind: string, parts: {PARTS_TYPE}, xmin: double, ymin: double, xmax: double, ymax: double>"
TAGS_TYPE = "map<string, string>"
MEMBERS_TYPE = "array<struct<type: string, ref: bigint, role: string>>"
LAST_EDIT_FIELDS = "version_no int, edited_at timestamp, uid bigint"


def _ids(columns: list[str]) -> str:
    return "".join(f", {column} bigint" for column in columns)


_BOUNDARY_SCHEMA = (
    f"id bigint, hierarchy_level int, name string, tags {TAGS_TYPE}, geom {GEOM_TYPE}"
)
_UNIT_SCHEMA = f"id bigint, name string, hierarchy_level int, geom {GEOM_TYPE}"
_ROAD_SCHEMA = (
    f"id bigint, name string, ref string, highway string, geom {GEOM_TYPE}"
    + _ids(UNIT_COLUMNS)
)

TABLE_SCHEMAS = {
    "osm_pbf_blocks": "block_id bigint, file_name string, payload binary",
    "osm_nodes": f"id bigint, lon double, lat double, tags {TAGS_TYPE}, {LAST_EDIT_FIELDS}",
    "osm_ways": f"id bigint, refs array<bigint>, tags {TAGS_TYPE}, {LAST_EDIT_FIELDS}",
    "osm_relations": f"id bigint, members {MEMBERS_TYPE}, tags {TAGS_TYPE}, {LAST_EDIT_FIELDS}",
    "osm_changes": (
        "change_id bigint, element_type string, element_id bigint, version_no int, change_kind string, "
        "edited_at timestamp, received_at timestamp, uid bigint, lon double, lat double, "
        f"refs array<bigint>, members {MEMBERS_TYPE}, tags {TAGS_TYPE}"
    ),
    "osm_boundaries": _BOUNDARY_SCHEMA,
    "traced_boundaries": _BOUNDARY_SCHEMA,
    "osm_places": f"id bigint, place string, name string, tags {TAGS_TYPE}, geom {GEOM_TYPE}",
    "osm_roads": f"id bigint, highway string, name string, ref string, tags {TAGS_TYPE}, geom {GEOM_TYPE}",
    **{
        level.table: _UNIT_SCHEMA
        + _ids([ancestor.id_column for ancestor in level.ancestors])
        for level in LEVELS
    },
    "road": _ROAD_SCHEMA,
    "address_units": ", ".join(
        f"{level.id_column} bigint, {level.name_column} string"
        for level in (LOCALITY, *LOCALITY.ancestors)
    ),
    "address_units_flat": "locality_id bigint, label string",
    "admin_units": _UNIT_SCHEMA + _ids(ANCESTOR_COLUMNS),
    "admin_roads": _ROAD_SCHEMA,
    "quarantined_units": _UNIT_SCHEMA + _ids(ANCESTOR_COLUMNS),
    "address_requests": (
        "request_id bigint, app_id bigint, requested_at timestamp, received_at timestamp, "
        "province string, city string, neighborhood string, locality string, street string, "
        "free_text string, lon double, lat double, confirmed_locality_id bigint"
    ),
    "graph_csv_records": "record_id bigint, file_name string, record_text string",
    "quarantined_records": "file_name string, line_no bigint, outcome string, record_text string",
    "admin_vertices": "id bigint, name string, hierarchy_level int, type string, labels array<string>",
    "road_vertices": "id bigint, name string, ref string, highway string",
    "has_child_edges": "parent_id bigint, child_id bigint, type string",
    "in_admin_edges": "road_id bigint, admin_id bigint",
}
