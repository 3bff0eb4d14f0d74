-- uses: unit_rows, graph_csv_read
SELECT table_name, id, count(*) AS cnt
FROM (
    SELECT level_name AS table_name, id FROM unit_rows
    UNION ALL SELECT 'road', id FROM admin_roads
    UNION ALL SELECT file_name, id FROM graph_csv_read WHERE status = 'ok' AND target_id IS NULL
)
GROUP BY ALL HAVING cnt > 1
