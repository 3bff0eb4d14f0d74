-- uses: city_candidates, city_mirror
SELECT id, name, 6 AS hierarchy_level, province_id, country_id
FROM (FROM city_candidates UNION ALL FROM city_mirror)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY province_id, country_id) = 1
