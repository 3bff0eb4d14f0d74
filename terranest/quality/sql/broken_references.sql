-- uses: all_elements
WITH listed AS (
    SELECT 'way' AS owner_type, id AS owner_id, 'node' AS type, unnest(refs) AS ref FROM osm_ways
    UNION SELECT 'relation', id, m.type, m.ref FROM (SELECT id, unnest(members) AS m FROM osm_relations)
)
SELECT owner_type AS element_type, owner_id AS id, count(*)::int AS n_references,
       count(*) FILTER (e.id IS NULL AND type = 'node')::int AS missing_nodes,
       count(*) FILTER (e.id IS NULL AND type = 'way')::int AS missing_ways,
       count(*) FILTER (e.id IS NULL AND type = 'relation')::int AS missing_relations
FROM listed LEFT JOIN all_elements e ON e.element_type = type AND e.id = ref
GROUP BY owner_type, owner_id HAVING count(e.id) < count(*)
