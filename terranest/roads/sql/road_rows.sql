-- The stored road rows with their length, their deepest unit, and the ids that they record from the top down.
-- uses: shape_edges
SELECT * EXCLUDE (geom),
       [country_id, province_id, city_id, municipality_id, neighborhood_id, locality_id, bloc_id] AS chain,
       list_max([depth FOR depth IN range(1, 8) IF chain[depth] IS NOT NULL]) AS unit_depth,
       [2, 4, 6, 7, 8, 9, 10][unit_depth] AS hierarchy_level,
       coalesce(bloc_id, locality_id, neighborhood_id, municipality_id, city_id, province_id, country_id) AS unit_id
FROM admin_roads JOIN (SELECT id, sum(metres) AS metres FROM shape_edges WHERE source = 'road' GROUP BY id) USING (id)
