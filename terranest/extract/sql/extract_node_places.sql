SELECT DISTINCT id, tags['place'] AS place, tags['name'] AS name, 'point' AS kind, cardinality(tags)::int AS n_tags,
       1 AS n_vertices, lon AS xmin, lat AS ymin, lon AS xmax, lat AS ymax
FROM osm_nodes WHERE tags['place'] IS NOT NULL
