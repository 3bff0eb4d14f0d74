-- uses: containment_join
SELECT p.place_id, name, hierarchy_level AS holder_level, boundary_id AS holder_id
FROM point_places p LEFT JOIN containment_join c ON c.place_id = p.place_id AND hierarchy_level IN (2, 4, 6, 7, 8)
WHERE place IN ('village', 'hamlet')
  AND p.place_id NOT IN (SELECT place_id FROM containment_join WHERE hierarchy_level = 9)
QUALIFY row_number() OVER (PARTITION BY p.place_id ORDER BY hierarchy_level DESC, boundary_id) = 1
