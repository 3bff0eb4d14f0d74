WITH traces AS (
    SELECT id, nullif(lower(trim(name, ' ')), '') AS name,
           list_filter(geom.parts[1][1], lambda v, i: i = 1 OR v != geom.parts[1][1][i - 1]) AS trace
    FROM osm_roads
)
SELECT id, min(id) OVER alike AS group_id, count(*) OVER alike AS group_size,
       count(DISTINCT name) OVER alike > 1 AS names_differ
FROM traces
WINDOW alike AS (PARTITION BY least(trace, list_reverse(trace)))
QUALIFY group_size > 1
