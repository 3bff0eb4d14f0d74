SELECT id, lower(trim(name, ' ')) AS name, lower(trim(ref, ' ')) AS ref, lower(trim(highway, ' ')) AS highway,
       len(geom.parts[1][1])::int AS n_vertices
FROM osm_roads WHERE coalesce(name, ref) IS NOT NULL
