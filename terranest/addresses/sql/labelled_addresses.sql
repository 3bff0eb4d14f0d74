-- uses: address_units
SELECT *, concat_ws(', ', locality_name, neighborhood_name, city_name, province_name) AS label FROM address_units
