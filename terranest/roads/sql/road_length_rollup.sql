-- uses: road_rows
SELECT scope, country_id, province_id, city_id, highway, count(*) AS n_roads, count(*) FILTER (name != '') AS n_named,
       sum(metres) / 1000 AS length_km
FROM (
    SELECT 'city' AS scope, country_id, province_id, city_id, highway, id, name, metres FROM road_rows
    UNION SELECT 'province', country_id, province_id, NULL, highway, id, name, metres FROM road_rows
    UNION SELECT 'country', country_id, NULL, NULL, highway, id, name, metres FROM road_rows
    UNION SELECT 'all', NULL, NULL, NULL, highway, id, name, metres FROM road_rows
)
GROUP BY ALL
