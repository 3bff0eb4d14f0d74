-- Each boundary with each boundary, of any level, that holds its anchor.
-- uses: containment
SELECT b.id, lower(trim(b.name, ' ')) AS name, b.hierarchy_level, area_id, area_level
FROM osm_boundaries b JOIN containment c ON c.source = 'boundary' AND c.id = b.id
