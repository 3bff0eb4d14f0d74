-- uses: administrative_relations
SELECT id AS relation_id, tags['name'] AS name, tags['admin_level'] AS admin_level,
       CASE WHEN admin_level IS NULL THEN 'no_level' WHEN hierarchy_level IS NULL THEN 'bad_level'
            WHEN xmin IS NULL THEN 'no_ways' ELSE 'open_ring' END AS reason,
       coalesce(n_loose_ends, 0) AS n_loose_ends
FROM administrative_relations r WHERE hierarchy_level IS NULL OR r.n_loose_ends IS DISTINCT FROM 0
