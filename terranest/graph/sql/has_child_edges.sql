-- uses: admin_vertices
SELECT DISTINCT id AS parent_id, target_id AS child_id, type FROM graph_csv_read
WHERE file_name = 'admin_edges.csv'
  AND id IN (SELECT id FROM admin_vertices) AND target_id IN (SELECT id FROM admin_vertices)
