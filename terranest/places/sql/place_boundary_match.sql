-- uses: containment_join
SELECT id AS boundary_id, b.hierarchy_level, lower(trim(b.name, ' ')) AS name, count(p.place_id) AS n_matches,
       min(p.place_id) AS place_id, arg_min(x, p.place_id) AS x, arg_min(y, p.place_id) AS y
FROM osm_boundaries b
LEFT JOIN (FROM containment_join JOIN point_places USING (place_id)) p
  ON p.boundary_id = id AND p.name = lower(trim(b.name, ' '))
WHERE trim(b.name, ' ') != '' GROUP BY ALL
