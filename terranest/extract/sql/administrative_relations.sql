-- Each administrative relation with its usable level and what its member lines add up to.
-- uses: way_lines
WITH relations AS (SELECT DISTINCT id, members, tags FROM osm_relations WHERE tags['boundary'] = 'administrative'),
lines AS (
    SELECT DISTINCT r.id AS relation_id, l.*
    FROM (SELECT id, unnest(members) AS m FROM relations) r JOIN way_lines l ON m.type = 'way' AND m.ref = l.id
),
ends AS (
    SELECT relation_id, node, count(*) % 2 AS loose
    FROM (SELECT relation_id, unnest([first_node, last_node]) AS node FROM lines) GROUP BY ALL
),
levels AS (
    SELECT id, try_cast(trim(tags['admin_level'], ' ') AS double) AS stated FROM relations
    WHERE regexp_full_match(tags['admin_level'], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
)
SELECT r.id, tags, if(stated = floor(stated), try_cast(stated AS int), NULL) AS hierarchy_level,
       (SELECT sum(loose)::int FROM ends WHERE relation_id = r.id) AS n_loose_ends, box.* EXCLUDE (id)
FROM relations r
LEFT JOIN levels USING (id)
LEFT JOIN (
    SELECT relation_id AS id, min(xmin) AS xmin, min(ymin) AS ymin, max(xmax) AS xmax, max(ymax) AS ymax
    FROM lines GROUP BY relation_id
) box USING (id)
