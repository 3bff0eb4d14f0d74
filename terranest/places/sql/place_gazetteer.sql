-- uses: held_by_units
SELECT p.id, lower(trim(place, ' ')) AS place, lower(trim(name, ' ')) AS name, x, y,
       h.hierarchy_level, unit_id, unit_name
FROM osm_places p
JOIN shape_anchors a ON a.source = 'place' AND a.id = p.id
LEFT JOIN held_by_units h ON h.source = 'place' AND h.id = p.id
QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY h.hierarchy_level DESC, unit_id) = 1
