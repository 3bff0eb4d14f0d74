-- Every anchor and request position with every boundary or unit that strictly contains it.
-- uses: shape_edges, shape_anchors
WITH points AS (
    SELECT * FROM shape_anchors
    UNION ALL SELECT DISTINCT 'request', 0, request_id, lon, lat FROM address_requests
),
sides AS (
    SELECT p.*, e.hierarchy_level AS area_level, e.id AS area_id, x1, y1, x2, y2,
           (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS side
    FROM points p JOIN shape_edges e ON y >= least(y1, y2) AND y <= greatest(y1, y2)
    WHERE e.kind = 'area' AND e.source = if(p.source IN ('unit', 'road', 'request'), 'unit', 'boundary')
)
SELECT source, hierarchy_level, id, area_level, area_id
FROM sides
GROUP BY ALL
HAVING count(*) FILTER ((y1 > y) != (y2 > y) AND (side > 0) = (y2 > y1)) % 2 = 1
   AND NOT bool_or(side = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
