-- uses: city
SELECT b.id, b.name, b.hierarchy_level, p.id AS city_id, province_id, country_id
FROM held_boundaries b JOIN city p ON p.id = area_id WHERE b.hierarchy_level = 7
