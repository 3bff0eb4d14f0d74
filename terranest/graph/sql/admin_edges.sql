-- uses: unit_rows
SELECT parent_id, id AS child_id, 'HAS_' || upper(level_name) AS rel_type FROM unit_rows WHERE parent_id IS NOT NULL
