-- The anchor of every stored geometry.
-- uses: shape_edges
WITH middles AS (
    SELECT *, (min(y1) OVER part + max(y1) OVER part) / 2 AS middle
    FROM shape_edges WHERE kind = 'area'
    WINDOW part AS (PARTITION BY source, hierarchy_level, id, part_no)
),
scans AS (
    SELECT *, (max(y1) FILTER (y1 <= middle) OVER part + min(y1) FILTER (y1 > middle) OVER part) / 2 AS y
    FROM middles
    WINDOW part AS (PARTITION BY source, hierarchy_level, id, part_no)
),
cuts AS (SELECT *, x1 + (y - y1) * (x2 - x1) / (y2 - y1) AS west FROM scans WHERE (y1 > y) != (y2 > y)),
stretches AS (
    SELECT *, lead(west) OVER line AS east FROM cuts
    WINDOW line AS (PARTITION BY source, hierarchy_level, id, part_no ORDER BY west)
    QUALIFY row_number() OVER line % 2 = 1
),
walks AS (
    SELECT *, sum(degrees) OVER (line ORDER BY step) - sum(degrees) OVER line / 2 AS past_half
    FROM shape_edges WHERE kind = 'line'
    WINDOW line AS (PARTITION BY source, id)
)
SELECT source, hierarchy_level, id, (west + east) / 2 AS x, y FROM stretches
QUALIFY row_number() OVER (PARTITION BY source, hierarchy_level, id ORDER BY west - east, part_no, west) = 1
UNION ALL
SELECT source, hierarchy_level, id,
       x2 - if(degrees = 0, 0, (x2 - x1) * (past_half / degrees)),
       y2 - if(degrees = 0, 0, (y2 - y1) * (past_half / degrees))
FROM walks WHERE past_half >= 0
QUALIFY row_number() OVER (PARTITION BY source, id ORDER BY step) = 1
UNION ALL
SELECT 'place', 0, id, geom.xmin, geom.ymin FROM osm_places WHERE geom.kind = 'point'
