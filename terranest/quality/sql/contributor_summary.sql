-- uses: all_elements
SELECT uid, count(lon) AS n_nodes, count(refs) AS n_ways, count(members) AS n_relations,
       count(refs) FILTER (tags['highway'] IS NOT NULL) AS n_roads,
       count(members) FILTER (tags['boundary'] = 'administrative') AS n_boundaries,
       min(edited_at) AS first_edit, max(edited_at) AS last_edit,
       count(DISTINCT make_timestamp(epoch_us(edited_at))::date) AS n_days
FROM all_elements WHERE uid IS NOT NULL GROUP BY uid
