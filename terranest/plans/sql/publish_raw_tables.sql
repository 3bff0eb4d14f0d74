SELECT table_name, id, hierarchy_level, coalesce(place, highway) AS category, name, ref,
       cardinality(tags)::int AS n_tags, geom.kind, len(flatten(geom.parts))::int AS n_rings,
       len(flatten(flatten(geom.parts)))::int AS n_vertices
FROM (
    SELECT 'osm_boundaries' AS table_name, * FROM osm_boundaries
    UNION ALL BY NAME SELECT 'osm_places' AS table_name, * FROM osm_places
    UNION ALL BY NAME SELECT 'osm_roads' AS table_name, * FROM osm_roads
)
