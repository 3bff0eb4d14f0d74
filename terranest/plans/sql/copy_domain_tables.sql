-- uses: levels
SELECT table_name, id, name, hierarchy_level, ref, highway, bloc_id, locality_id, neighborhood_id, municipality_id,
       city_id, province_id, country_id, len(flatten(flatten(geom.parts)))::int AS n_vertices
FROM (
    SELECT level_name AS table_name, * FROM admin_units JOIN levels USING (hierarchy_level)
    UNION ALL BY NAME SELECT 'road' AS table_name, * FROM admin_roads
)
