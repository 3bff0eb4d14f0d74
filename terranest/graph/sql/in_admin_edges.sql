-- uses: admin_vertices, road_vertices
SELECT DISTINCT id AS road_id, target_id AS admin_id FROM graph_csv_read
WHERE file_name = 'road_admin_edges.csv'
  AND id IN (SELECT id FROM road_vertices) AND target_id IN (SELECT id FROM admin_vertices)
