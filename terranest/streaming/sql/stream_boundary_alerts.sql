WITH watched AS (FROM osm_relations WHERE tags['boundary'] = 'administrative'),
borders AS (SELECT id, m.ref FROM (SELECT id, unnest(members) AS m FROM watched) WHERE m.type = 'way'),
parts(id, element_type, element_id) AS (
    SELECT id, 'relation', id FROM watched
    UNION SELECT id, 'way', ref FROM borders
    UNION SELECT b.id, 'node', unnest(refs) FROM borders b JOIN osm_ways w ON w.id = ref
)
SELECT DISTINCT change_id, id AS relation_id, element_type, element_id, change_kind,
       watched.tags['admin_level'] AS admin_level
FROM osm_changes JOIN parts USING (element_type, element_id) JOIN watched USING (id)
