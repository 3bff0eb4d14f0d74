-- uses: unit_rows
SELECT id, coalesce(name, '') AS name, hierarchy_level, level_name AS type FROM unit_rows
