-- uses: unit_rows, road_units
WITH rings AS (
    SELECT hierarchy_level, id, part_no, ring_no, sum(metres) AS metres,
           abs(sum(radians(x2 - x1) * (sin(radians(y1)) + sin(radians(y2))) / 2)) * 6371.0088 ^ 2 AS km2
    FROM shape_edges WHERE source = 'unit' GROUP BY ALL
),
shapes AS (
    SELECT hierarchy_level, id, sum(if(ring_no = 1, km2, -km2)) AS area_km2, sum(metres) / 1000 AS border_km
    FROM rings GROUP BY ALL
),
roads AS (SELECT hierarchy_level, unit_id AS id, count(*) AS n, sum(metres) / 1000 AS km FROM road_units GROUP BY ALL)
SELECT hierarchy_level, id, name, area_km2, border_km,
       (SELECT count(DISTINCT c.id) FROM unit_rows c WHERE parent_id = u.id AND parent_level = u.hierarchy_level)
           AS n_children,
       coalesce(n, 0) AS n_roads, coalesce(km, 0) AS road_km, road_km / area_km2 AS road_density
FROM (SELECT DISTINCT hierarchy_level, id, name FROM admin_units) u
JOIN shapes USING (hierarchy_level, id)
LEFT JOIN roads USING (hierarchy_level, id)
