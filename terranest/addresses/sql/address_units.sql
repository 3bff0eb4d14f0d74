WITH known AS (SELECT map(list((hierarchy_level, id)), list({'id': id, 'name': name})) AS unit
               FROM (SELECT DISTINCT hierarchy_level, id, name FROM admin_units))
SELECT DISTINCT id AS locality_id, name AS locality_name,
       unit[(8, u.neighborhood_id)].id AS neighborhood_id, unit[(8, u.neighborhood_id)].name AS neighborhood_name,
       unit[(7, u.municipality_id)].id AS municipality_id, unit[(7, u.municipality_id)].name AS municipality_name,
       unit[(6, u.city_id)].id AS city_id, unit[(6, u.city_id)].name AS city_name,
       unit[(4, u.province_id)].id AS province_id, unit[(4, u.province_id)].name AS province_name,
       unit[(2, u.country_id)].id AS country_id, unit[(2, u.country_id)].name AS country_name
FROM admin_units u, known WHERE hierarchy_level = 9
