-- uses: city_candidates
FROM (
    SELECT *, false AS is_mirror FROM city_candidates
    UNION ALL
    SELECT id, name, id, country_id, true FROM province WHERE id NOT IN (SELECT province_id FROM city_candidates)
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY province_id, country_id) = 1
