-- The nodes that exist along each way, each with the one before it.
WITH steps AS (SELECT DISTINCT id, unnest(refs) AS node, generate_subscripts(refs, 1) AS step FROM osm_ways)
SELECT s.*, lon AS x, lat AS y, lag(node) OVER way AS previous, lag(lon) OVER way AS x0, lag(lat) OVER way AS y0
FROM steps s JOIN (SELECT DISTINCT id, lon, lat FROM osm_nodes) n ON n.id = s.node
WINDOW way AS (PARTITION BY s.id ORDER BY step)
