-- uses: road_rows
SELECT id AS road_id, unit_id AS admin_osm_id FROM road_rows WHERE unit_id IS NOT NULL
