-- uses: graph_csv_read, levels
SELECT id, name, hierarchy_level, type, array_to_string(list_sort(list_distinct(
           ['Admin'] || list(upper(level_name[1]) || level_name[2:]) OVER (PARTITION BY id))), ',') AS labels
FROM graph_csv_read LEFT JOIN levels USING (hierarchy_level)
WHERE file_name = 'admin_nodes.csv' AND status = 'ok'
QUALIFY record_id = max(record_id) OVER (PARTITION BY id)
