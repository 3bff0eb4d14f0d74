-- uses: admin_nodes, admin_edges, road_admin_edges
SELECT file_name, id, target_id, name, hierarchy_level, type, ref, highway
FROM (
    SELECT 'admin_nodes.csv' AS file_name, * FROM admin_nodes
    UNION ALL BY NAME SELECT 'admin_edges.csv' AS file_name, * FROM admin_edges t(id, target_id, type)
    UNION ALL BY NAME SELECT 'road_admin_edges.csv' AS file_name, * FROM road_admin_edges t(id, target_id)
    UNION ALL BY NAME
    SELECT 'roads.csv' AS file_name, id, concat(name) AS name, concat(ref) AS ref, highway FROM admin_roads
)
