-- uses: graph_ancestors, in_admin_edges
SELECT id,
       (SELECT count(*) FROM graph_ancestors WHERE ancestor_id = id) AS n_descendants,
       (SELECT count(*) FROM in_admin_edges WHERE admin_id = id) AS n_direct_roads,
       (SELECT count(DISTINCT road_id) FROM in_admin_edges
        WHERE admin_id = id
           OR admin_id IN (SELECT descendant_id FROM graph_ancestors WHERE ancestor_id = id)) AS n_roads
FROM admin_vertices
