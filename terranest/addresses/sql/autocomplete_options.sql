WITH localities AS (
    SELECT u.id AS locality_id, u.name, count(DISTINCT r.id) AS n_roads
    FROM admin_units u LEFT JOIN admin_roads r ON r.locality_id = u.id
    WHERE hierarchy_level = 9 AND u.name != '' GROUP BY ALL
)
SELECT typed_text, row_number() OVER (PARTITION BY typed_text ORDER BY n_roads DESC, name, locality_id)::int AS rank_no,
       locality_id, name, n_roads
FROM (SELECT *, name[:unnest(range(1, length(name) + 1))] AS typed_text FROM localities)
QUALIFY rank_no <= 10
