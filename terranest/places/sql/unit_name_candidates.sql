-- uses: containment_join
SELECT id AS boundary_id, b.hierarchy_level, count(place_id) OVER (PARTITION BY id) AS n_candidates, place_id,
       p.name AS proposed_name
FROM osm_boundaries b
LEFT JOIN (FROM containment_join JOIN point_places USING (place_id)) p ON p.boundary_id = id AND p.name != ''
WHERE trim(concat(b.name), ' ') = ''
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY list_position(['city', 'town', 'suburb', 'village', 'neighbourhood', 'hamlet'], place), place_id
) = 1
