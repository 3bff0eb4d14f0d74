-- uses: province
SELECT b.id, b.name, p.id AS province_id, country_id
FROM held_boundaries b JOIN province p ON p.id = area_id WHERE b.hierarchy_level = 6
