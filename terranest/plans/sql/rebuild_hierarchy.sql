-- uses: bloc
SELECT hierarchy_level, id, name, locality_id, neighborhood_id, municipality_id, city_id, province_id, country_id
FROM (
    FROM country UNION ALL BY NAME FROM province UNION ALL BY NAME FROM city UNION ALL BY NAME FROM municipality
    UNION ALL BY NAME FROM neighborhood UNION ALL BY NAME FROM locality UNION ALL BY NAME FROM bloc
)
