-- uses: address_units
SELECT locality_id, locality_name AS locality, neighborhood_name AS neighborhood, municipality_name AS municipality,
       city_name AS city, province_name AS province, country_name AS country
FROM address_units
QUALIFY row_number() OVER (
    PARTITION BY locality_id ORDER BY neighborhood_id, municipality_id, city_id, province_id, country_id
) = 1
ORDER BY locality_id LIMIT 20
