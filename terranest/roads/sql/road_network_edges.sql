-- uses: extract_roads
WITH paths AS (FROM way_steps SEMI JOIN extract_roads USING (id) WHERE node IS DISTINCT FROM previous),
cuts AS (
    SELECT node FROM paths GROUP BY node HAVING count(*) > 1
    UNION SELECT id FROM osm_nodes WHERE tags['place'] IS NOT NULL
),
legs AS (
    SELECT *, step = min(step) OVER (PARTITION BY id) OR previous IN (FROM cuts) AS opens
    FROM paths WHERE previous IS NOT NULL
)
SELECT id AS way_id, edge_no, arg_min(previous, step) AS from_node, arg_max(node, step) AS to_node,
       sum(2 * 6371008.8 * asin(sqrt(sin(radians(y - y0) / 2) ^ 2
           + cos(radians(y0)) * cos(radians(y)) * sin(radians(x - x0) / 2) ^ 2))) AS length_m
FROM (SELECT *, sum(opens::int) OVER (PARTITION BY id ORDER BY step)::int AS edge_no FROM legs)
GROUP BY ALL
