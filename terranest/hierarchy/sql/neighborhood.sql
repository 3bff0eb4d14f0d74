-- uses: municipality
SELECT b.id, b.name, b.hierarchy_level, p.id AS municipality_id, city_id, province_id, country_id
FROM held_boundaries b JOIN municipality p ON p.id = area_id WHERE b.hierarchy_level = 8
