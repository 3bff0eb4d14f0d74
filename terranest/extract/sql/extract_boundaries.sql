-- uses: administrative_relations
SELECT -id - 100000000000000000 AS id, hierarchy_level, tags['name'] AS name, cardinality(tags)::int AS n_tags,
       xmin, ymin, xmax, ymax
FROM administrative_relations WHERE hierarchy_level IS NOT NULL AND n_loose_ends = 0
