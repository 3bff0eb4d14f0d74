-- uses: held_by_units, levels
SELECT b.id, b.hierarchy_level, lower(trim(name, ' ')) AS name,
       CASE WHEN level_name IS NULL THEN 'unused_level'
            WHEN EXISTS (FROM held_boundaries p WHERE p.id = b.id AND area_level = parent_level) THEN 'parent_dropped'
            ELSE 'no_parent' END AS reason,
       h.hierarchy_level AS holder_level, unit_id AS holder_id
FROM osm_boundaries b
LEFT JOIN levels USING (hierarchy_level)
LEFT JOIN held_by_units h ON source = 'boundary' AND h.id = b.id AND h.hierarchy_level < b.hierarchy_level
WHERE b.id NOT IN (SELECT id FROM rebuild_hierarchy)
QUALIFY row_number() OVER (PARTITION BY b.id ORDER BY h.hierarchy_level DESC, unit_id) = 1
