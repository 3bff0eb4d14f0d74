-- uses: way_lines
SELECT DISTINCT -id AS id, tags['place'] AS place, tags['name'] AS name,
       if(is_closed AND n_vertices >= 4, 'area', 'line') AS kind, cardinality(tags)::int AS n_tags,
       n_vertices, xmin, ymin, xmax, ymax
FROM osm_ways JOIN way_lines USING (id) WHERE tags['place'] IS NOT NULL
