-- uses: has_child_edges, in_admin_edges
SELECT kind, id, target_id, name, hierarchy_level, type, labels, ref, highway
FROM (
    SELECT 'Admin' AS kind, * FROM admin_vertices
    UNION ALL BY NAME SELECT 'Road' AS kind, * FROM road_vertices
    UNION ALL BY NAME SELECT 'HAS_CHILD' AS kind, * FROM has_child_edges t(id, target_id, type)
    UNION ALL BY NAME SELECT 'IN_ADMIN' AS kind, * FROM in_admin_edges t(id, target_id)
)
