-- uses: unit_rows, containment
FROM (
    SELECT DISTINCT hierarchy_level, id, parent_id, CASE
        WHEN parent_id IS NULL THEN 'no_parent_id'
        WHEN NOT EXISTS (FROM unit_rows p WHERE p.id = u.parent_id AND p.hierarchy_level = u.parent_level)
            THEN 'parent_missing'
        WHEN NOT EXISTS (
            FROM containment c WHERE source = 'unit' AND c.id = u.id AND c.hierarchy_level = u.hierarchy_level
                                 AND area_id = u.parent_id AND area_level = u.parent_level
        ) THEN 'outside_parent'
        WHEN NOT EXISTS (
            FROM unit_rows p
            WHERE p.id = u.parent_id AND p.hierarchy_level = u.parent_level
              AND [d FOR d IN range(1, u.parent_depth)
                   IF p.chain[d] IS DISTINCT FROM u.chain[d] AND (d != 4 OR u.level_name != 'bloc')] = []
        ) THEN 'ancestors_differ' END AS problem
    FROM unit_rows u WHERE parent_level IS NOT NULL
)
WHERE problem IS NOT NULL
