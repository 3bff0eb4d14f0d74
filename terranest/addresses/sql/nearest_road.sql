-- uses: position_distances
WITH tied AS (
    FROM position_distances WHERE source = 'road' AND planar_distance <= 0.05
    QUALIFY planar_distance <= min(planar_distance) OVER (PARTITION BY request_id) + 1e-12
)
SELECT request_id, id AS road_id, name, ref, planar_distance
FROM forms LEFT JOIN tied USING (request_id) LEFT JOIN admin_roads USING (id)
WHERE has_position
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY id) = 1
