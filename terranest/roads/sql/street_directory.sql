-- uses: road_rows
SELECT hierarchy_level, unit_id, name AS street_name, unit_name, count(*) AS n_roads, sum(metres) AS length_m,
       string_agg(DISTINCT highway, ',' ORDER BY highway) AS classes
FROM (SELECT DISTINCT hierarchy_level, unit_id, name, id, highway, metres FROM road_rows)
LEFT JOIN (SELECT DISTINCT hierarchy_level, id AS unit_id, name AS unit_name FROM admin_units)
    USING (hierarchy_level, unit_id)
WHERE unit_id IS NOT NULL AND name != '' GROUP BY ALL
