-- uses: levels
SELECT level_name AS item, count(id) AS cnt FROM levels LEFT JOIN admin_units USING (hierarchy_level) GROUP BY ALL
UNION ALL SELECT 'road', count(*) FROM admin_roads
