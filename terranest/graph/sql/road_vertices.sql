-- uses: graph_csv_read
SELECT id, name, ref, highway FROM graph_csv_read
WHERE file_name = 'roads.csv' AND status = 'ok'
QUALIFY record_id = max(record_id) OVER (PARTITION BY id)
