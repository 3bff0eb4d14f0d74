-- uses: address_validation, position_distances, containment
SELECT request_id, locality_id, c.id IS NOT NULL AS is_inside, if(is_inside, 0, d.planar_distance) AS planar_distance
FROM address_validation
JOIN position_distances d USING (request_id)
LEFT JOIN containment c ON c.source = 'request' AND c.id = request_id AND area_id = locality_id AND area_level = 9
WHERE d.source = 'unit' AND d.id = locality_id
