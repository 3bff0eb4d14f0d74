-- uses: neighborhood
SELECT b.id, b.name, b.hierarchy_level, p.id AS neighborhood_id, municipality_id, city_id, province_id, country_id
FROM held_boundaries b JOIN neighborhood p ON p.id = area_id WHERE b.hierarchy_level = 9
