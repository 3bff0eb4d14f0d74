-- Each raw feature with each unit of the rebuilt hierarchy that holds its anchor.
-- uses: rebuild_hierarchy
SELECT DISTINCT source, c.id, u.hierarchy_level, u.id AS unit_id, u.name AS unit_name
FROM containment c JOIN rebuild_hierarchy u ON u.id = area_id
