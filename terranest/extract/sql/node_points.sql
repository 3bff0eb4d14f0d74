SELECT DISTINCT id, lon, lat, 6378137 * radians(lon) AS x,
       CASE WHEN lat = 0 THEN 0 WHEN abs(lat) < 90 THEN 6378137 * ln(tan(pi() / 4 + radians(lat) / 2)) END AS y
FROM osm_nodes
