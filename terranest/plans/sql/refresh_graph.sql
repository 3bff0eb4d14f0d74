-- uses: admin_nodes, admin_edges, road_admin_edges
SELECT DISTINCT kind, id, target_id, nullif(name, '') AS name, hierarchy_level, type, labels,
       nullif(ref, '') AS ref, nullif(highway, '') AS highway
FROM (
    SELECT 'Admin' AS kind, id, arg_max(name, hierarchy_level) AS name, max(hierarchy_level) AS hierarchy_level,
           arg_max(type, hierarchy_level) AS type,
           array_to_string(list_sort(['Admin'] || list(DISTINCT upper(type[1]) || type[2:])), ',') AS labels
    FROM admin_nodes GROUP BY id
    UNION ALL BY NAME SELECT 'Road' AS kind, id, name, ref, highway FROM admin_roads
    UNION ALL BY NAME
    SELECT 'HAS_CHILD' AS kind, * FROM admin_edges t(id, target_id, type) WHERE id IN (SELECT id FROM admin_units)
    UNION ALL BY NAME
    SELECT 'IN_ADMIN' AS kind, * FROM road_admin_edges t(id, target_id) WHERE target_id IN (SELECT id FROM admin_units)
)
