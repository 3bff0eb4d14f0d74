-- uses: way_lines
SELECT DISTINCT id, tags['highway'] AS highway, tags['name'] AS name, tags['ref'] AS ref,
       cardinality(tags)::int AS n_tags, n_vertices, planar_length
FROM osm_ways JOIN way_lines USING (id) WHERE tags['highway'] IS NOT NULL
