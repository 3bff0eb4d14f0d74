WITH headers(file_name, header) AS (
    VALUES ('admin_nodes.csv', 'id,name,hierarchy_level,type'), ('admin_edges.csv', 'parent_id,child_id,rel_type'),
           ('roads.csv', 'id,name,ref,highway'), ('road_admin_edges.csv', 'road_id,admin_osm_id')
),
cut AS (
    SELECT *, string_split(header, ',') AS names,
           regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS raw
    FROM graph_csv_records JOIN headers USING (file_name)
),
named AS (
    SELECT *, array_to_string(raw, ',') = record_text AND len(raw) = len(names) AS is_well_formed,
           [nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '') FOR f IN raw] AS texts
    FROM cut
),
typed AS (
    SELECT *, [if(regexp_full_match(f, '-?[0-9]+'), try_cast(f AS bigint), NULL) FOR f IN texts] AS numbers FROM named
),
judged AS (
    SELECT *, CASE WHEN record_text = header THEN 'header'
                   WHEN NOT is_well_formed OR numbers[1] IS NULL THEN 'bad'
                   WHEN file_name LIKE '%edges.csv' AND numbers[2] IS NULL THEN 'bad'
                   WHEN names[3] = 'rel_type' AND texts[3] IS NULL THEN 'bad'
                   ELSE 'ok' END AS status
    FROM typed
)
FROM (SELECT record_id, file_name, status FROM judged)
LEFT JOIN (
    SELECT record_id, numbers[1] AS id, if(file_name LIKE '%edges.csv', numbers[2], NULL) AS target_id,
           texts[list_position(names, 'name')] AS name,
           try_cast(numbers[list_position(names, 'hierarchy_level')] AS int) AS hierarchy_level,
           if(file_name LIKE 'admin%', texts[-1], NULL) AS type,
           texts[list_position(names, 'ref')] AS ref, texts[list_position(names, 'highway')] AS highway
    FROM judged WHERE status = 'ok'
) USING (record_id)
