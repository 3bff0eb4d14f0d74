-- The planar distance from each usable position to each stored road and each locality's border.
-- uses: forms, shape_edges
WITH feet AS (
    SELECT *,
           if(degrees = 0, 0, greatest(0, least(1, ((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)) / degrees ^ 2))) AS t
    FROM forms, shape_edges WHERE has_position AND (source = 'road' OR (source = 'unit' AND hierarchy_level = 9))
)
SELECT request_id, source, id, min(sqrt((x - x1 - t * (x2 - x1)) ^ 2 + (y - y1 - t * (y2 - y1)) ^ 2)) AS planar_distance
FROM feet GROUP BY ALL
