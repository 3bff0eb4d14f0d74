-- uses: held_boundaries, country
SELECT b.id, b.name, b.hierarchy_level, p.id AS country_id
FROM held_boundaries b JOIN country p ON p.id = area_id WHERE b.hierarchy_level = 4
