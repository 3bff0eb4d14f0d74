-- uses: containment, levels
WITH RECURSIVE stored AS (
    SELECT level_name AS table_name, 'unit' AS source, hierarchy_level, id, name,
           [country_id, province_id, city_id, municipality_id, neighborhood_id, locality_id, NULL] AS recorded
    FROM admin_units JOIN levels USING (hierarchy_level)
    UNION ALL
    SELECT 'road', 'road', 0, id, name,
           [country_id, province_id, city_id, municipality_id, neighborhood_id, locality_id, bloc_id]
    FROM admin_roads
), candidates AS MATERIALIZED (
    SELECT source, hierarchy_level, id, area_level, area_id,
           bool_and(recorded[list_position([2, 4, 6, 7, 8, 9, 10], area_level)] IS DISTINCT FROM area_id) AS is_new
    FROM containment JOIN stored USING (source, hierarchy_level, id) GROUP BY ALL
), kept(hierarchy_level, id, above) AS (
    SELECT DISTINCT hierarchy_level, id, []::BIGINT[] FROM admin_units WHERE hierarchy_level = 2
    UNION ALL
    SELECT c.hierarchy_level, c.id, first(list_append(p.above, p.id) ORDER BY is_new, p.id)
    FROM candidates c JOIN levels USING (hierarchy_level)
    JOIN kept p ON p.id = area_id AND p.hierarchy_level = area_level AND area_level = parent_level
    GROUP BY c.hierarchy_level, c.id
), chains AS (
    FROM kept
    UNION ALL
    SELECT 0, c.id, first(list_append(p.above, p.id) ORDER BY area_level DESC, is_new, p.id)
    FROM candidates c JOIN kept p ON p.id = area_id AND p.hierarchy_level = area_level
    WHERE source = 'road' GROUP BY c.id
)
SELECT table_name, id, name, above[7] AS bloc_id, above[6] AS locality_id, above[5] AS neighborhood_id,
       if(table_name = 'bloc', NULL, above[4]) AS municipality_id,
       above[3] AS city_id, above[2] AS province_id, above[1] AS country_id,
       bool_or(recorded IS DISTINCT FROM [
           above[1], above[2], above[3], if(table_name = 'bloc', NULL, above[4]), above[5], above[6], above[7]
       ]) AS is_changed
FROM stored LEFT JOIN chains USING (hierarchy_level, id)
WHERE above IS NOT NULL OR source = 'road'
GROUP BY table_name, id, name, above
