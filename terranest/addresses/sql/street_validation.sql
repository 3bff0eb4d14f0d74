-- uses: address_validation
WITH asked AS (FROM address_validation JOIN forms USING (request_id) WHERE status = 'valid' AND street IS NOT NULL),
earned AS (
    SELECT request_id, a.locality_id, 1 AS grade, r.id
    FROM asked a JOIN admin_roads r ON r.name = street AND r.locality_id = a.locality_id
    UNION
    SELECT request_id, a.locality_id, 2, r.id
    FROM asked a
    JOIN admin_units u ON u.id = a.locality_id AND hierarchy_level = 9
    JOIN admin_roads r ON r.name = street AND r.city_id = u.city_id
    UNION
    SELECT request_id, locality_id, 3, NULL FROM asked
)
SELECT request_id, locality_id, ['in_locality', 'in_city', 'not_found'][grade] AS status, count(id) AS n_roads,
       min(id) AS road_id
FROM earned GROUP BY request_id, locality_id, grade
QUALIFY grade = min(grade) OVER (PARTITION BY request_id)
