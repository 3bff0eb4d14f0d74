-- uses: shape_anchors
WITH asked AS (
    SELECT DISTINCT request_id, nullif(lower(trim(COLUMNS('^(street|locality|neighborhood|city|province)$'), ' ')), '')
    FROM address_requests
), chains AS (
    SELECT DISTINCT u.id, u.hierarchy_level, u.name, n.name AS in_neighborhood, c.name AS in_city, p.name AS in_province
    FROM admin_units u
    LEFT JOIN admin_units n ON n.id = u.neighborhood_id AND n.hierarchy_level = 8
    LEFT JOIN admin_units c ON c.id = u.city_id AND c.hierarchy_level = 6
    LEFT JOIN admin_units p ON p.id = u.province_id AND p.hierarchy_level = 4
), found AS (
    SELECT request_id, street, hierarchy_level, min(id) AS unit_id
    FROM asked JOIN chains ON name = CASE hierarchy_level
        WHEN 9 THEN locality WHEN 8 THEN neighborhood WHEN 6 THEN city WHEN 4 THEN province END
    WHERE (hierarchy_level <= 8 OR neighborhood IS NULL OR neighborhood = in_neighborhood)
      AND (hierarchy_level <= 6 OR city IS NULL OR city = in_city)
      AND (hierarchy_level <= 4 OR province IS NULL OR province = in_province)
    GROUP BY request_id, street, hierarchy_level HAVING count(DISTINCT id) = 1
    QUALIFY hierarchy_level = max(hierarchy_level) OVER (PARTITION BY request_id)
), on_roads AS (
    SELECT request_id, hierarchy_level, unit_id, min(r.id) FILTER (unit_id = CASE hierarchy_level
        WHEN 9 THEN locality_id WHEN 8 THEN neighborhood_id WHEN 6 THEN city_id ELSE province_id END) AS road_id
    FROM found LEFT JOIN admin_roads r ON r.name = street GROUP BY ALL
)
SELECT DISTINCT request_id, f.hierarchy_level, unit_id, road_id, coalesce(r.x, u.x) AS x, coalesce(r.y, u.y) AS y
FROM asked LEFT JOIN on_roads f USING (request_id)
LEFT JOIN shape_anchors u ON u.source = 'unit' AND u.id = unit_id AND u.hierarchy_level = f.hierarchy_level
LEFT JOIN shape_anchors r ON r.source = 'road' AND r.id = road_id
