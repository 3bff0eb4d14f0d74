-- uses: unit_rows, containment
WITH orphans AS (
    FROM unit_rows u
    ANTI JOIN containment c
      ON source = 'unit' AND c.id = u.id AND c.hierarchy_level = u.hierarchy_level AND area_level = parent_level
)
SELECT l.level_name || '->' || up.level_name AS item, count(o.id) AS cnt
FROM levels l
JOIN levels up ON up.hierarchy_level = l.parent_level
LEFT JOIN orphans o ON o.hierarchy_level = l.hierarchy_level
WHERE l.level_name != 'bloc' GROUP BY ALL
