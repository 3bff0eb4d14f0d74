-- The stored unit rows with their level's name, their parent, and the ids that they record from the top down.
-- uses: levels
SELECT * EXCLUDE (geom),
       [country_id, province_id, city_id, municipality_id, neighborhood_id, locality_id] AS chain,
       list_position([2, 4, 6, 7, 8, 9], parent_level) AS parent_depth, chain[parent_depth] AS parent_id
FROM admin_units JOIN levels USING (hierarchy_level)
