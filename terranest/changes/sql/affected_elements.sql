-- uses: effective_changes
WITH edited AS (
    SELECT element_type, id, if(change_kind = 'delete', 'deleted', 'edited') AS cause FROM effective_changes
),
with_ways AS (
    FROM edited
    UNION SELECT 'way', id, 'node' FROM (SELECT id, unnest(refs) AS node FROM osm_ways)
          WHERE node IN (SELECT id FROM edited WHERE element_type = 'node')
)
SELECT element_type, id, min(cause) AS cause
FROM (
    FROM with_ways
    UNION SELECT 'relation', id, 'way' FROM (SELECT id, unnest(members) AS m FROM osm_relations)
          WHERE m.type = 'way' AND m.ref IN (SELECT id FROM with_ways WHERE element_type = 'way')
)
GROUP BY ALL
