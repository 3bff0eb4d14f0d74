-- uses: forms, containment
SELECT request_id,
       CASE WHEN NOT has_position THEN 'no_position' WHEN count(area_id) = 0 THEN 'outside' ELSE 'found' END AS status,
       min(area_id) FILTER (area_level = 10) AS bloc_id, min(area_id) FILTER (area_level = 9) AS locality_id,
       min(area_id) FILTER (area_level = 8) AS neighborhood_id, min(area_id) FILTER (area_level = 7) AS municipality_id,
       min(area_id) FILTER (area_level = 6) AS city_id, min(area_id) FILTER (area_level = 4) AS province_id,
       min(area_id) FILTER (area_level = 2) AS country_id, first(name ORDER BY area_level DESC, area_id) AS unit_name
FROM forms
LEFT JOIN containment c ON source = 'request' AND c.id = request_id
LEFT JOIN admin_units u ON u.id = area_id AND u.hierarchy_level = area_level
GROUP BY request_id, has_position
