-- uses: locality
SELECT b.id, b.name, b.hierarchy_level, p.id AS locality_id, neighborhood_id, city_id, province_id, country_id
FROM held_boundaries b JOIN locality p ON p.id = area_id WHERE b.hierarchy_level = 10
