-- Every segment of every stored geometry. Only units are told apart by level.
WITH shapes AS (
    SELECT 'boundary' AS source, hierarchy_level, id, geom FROM osm_boundaries
    UNION ALL SELECT 'place', 0, id, geom FROM osm_places
    UNION ALL SELECT 'raw road', 0, id, geom FROM osm_roads
    UNION ALL SELECT DISTINCT 'unit', hierarchy_level, id, geom FROM admin_units
    UNION ALL SELECT DISTINCT 'road', 0, id, geom FROM admin_roads
),
parts AS (
    SELECT source, hierarchy_level, id, geom.kind, unnest(geom.parts) AS part,
           generate_subscripts(geom.parts, 1) AS part_no
    FROM shapes
),
rings AS (SELECT * EXCLUDE (part), unnest(part) AS ring, generate_subscripts(part, 1) AS ring_no FROM parts),
pairs AS (
    SELECT * EXCLUDE (ring), unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b, generate_subscripts(ring[2:], 1) AS step
    FROM rings
)
SELECT * EXCLUDE (a, b), a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2,
       sqrt((b.x - a.x) ^ 2 + (b.y - a.y) ^ 2) AS degrees,
       2 * 6371008.8 * asin(sqrt(sin(radians(b.y - a.y) / 2) ^ 2
           + cos(radians(a.y)) * cos(radians(b.y)) * sin(radians(b.x - a.x) / 2) ^ 2)) AS metres
FROM pairs
