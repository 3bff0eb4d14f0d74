SELECT DISTINCT *
FROM (
    SELECT 'node' AS element_type, * FROM osm_nodes
    UNION ALL BY NAME SELECT 'way' AS element_type, * FROM osm_ways
    UNION ALL BY NAME SELECT 'relation' AS element_type, * FROM osm_relations
)
