-- uses: unit_rows, road_rows
SELECT DISTINCT r.id AS road_id, r.hierarchy_level, unit_id,
       if(count(u.id) = 0, 'unit_missing', 'chain_differs') AS problem
FROM road_rows r LEFT JOIN unit_rows u ON u.id = unit_id AND u.hierarchy_level = r.hierarchy_level
WHERE unit_id IS NOT NULL
GROUP BY r.id, r.hierarchy_level, unit_id, r.chain
HAVING NOT bool_or(u.id IS NOT NULL AND [] = [
    d FOR d IN range(1, unit_depth) IF r.chain[d] IS DISTINCT FROM u.chain[d] AND (d != 4 OR u.level_name != 'bloc')
])
