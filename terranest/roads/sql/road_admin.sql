-- uses: named_roads, held_by_units
WITH options AS (
    SELECT r.id, l.hierarchy_level, unit_id
    FROM named_roads r, (SELECT unnest([2, 4, 6, 7, 8, 9, 10]) AS hierarchy_level) l
    LEFT JOIN LATERAL (
        SELECT unit_id FROM held_by_units h
        WHERE source = 'raw road' AND h.id = r.id AND h.hierarchy_level = l.hierarchy_level
    ) ON true
)
SELECT * EXCLUDE (n_vertices),
       coalesce(bloc_id, locality_id, neighborhood_id, municipality_id, city_id, province_id, country_id) AS deepest_id
FROM named_roads
JOIN (SELECT id, unit_id AS bloc_id FROM options WHERE hierarchy_level = 10) USING (id)
JOIN (SELECT id, unit_id AS locality_id FROM options WHERE hierarchy_level = 9) USING (id)
JOIN (SELECT id, unit_id AS neighborhood_id FROM options WHERE hierarchy_level = 8) USING (id)
JOIN (SELECT id, unit_id AS municipality_id FROM options WHERE hierarchy_level = 7) USING (id)
JOIN (SELECT id, unit_id AS city_id FROM options WHERE hierarchy_level = 6) USING (id)
JOIN (SELECT id, unit_id AS province_id FROM options WHERE hierarchy_level = 4) USING (id)
JOIN (SELECT id, unit_id AS country_id FROM options WHERE hierarchy_level = 2) USING (id)
