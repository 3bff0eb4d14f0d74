-- uses: unit_rows
WITH options AS (
    SELECT DISTINCT hierarchy_level, parent_level, parent_id, id, name FROM unit_rows
    WHERE name != '' AND (parent_id IS NOT NULL OR parent_level IS NULL)
)
SELECT hierarchy_level, parent_id, id, name,
       row_number() OVER (PARTITION BY hierarchy_level, parent_id ORDER BY name, id)::int AS list_position,
       count(*) OVER (PARTITION BY hierarchy_level, parent_id, name) > 1 AS is_homonym,
       EXISTS (FROM options c WHERE c.parent_id = o.id AND c.parent_level = o.hierarchy_level) AS has_options
FROM options o
