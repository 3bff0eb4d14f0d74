-- uses: point_places, containment
SELECT place_id, area_id AS boundary_id, area_level AS hierarchy_level
FROM point_places LEFT JOIN containment ON source = 'place' AND id = place_id
