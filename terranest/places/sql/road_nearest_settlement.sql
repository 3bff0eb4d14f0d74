-- uses: point_places, shape_anchors
WITH tied AS (
    SELECT id AS road_id, place_id, name AS place_name,
           2 * 6371008.8 * asin(sqrt(sin(radians(p.y - r.y) / 2) ^ 2
               + cos(radians(r.y)) * cos(radians(p.y)) * sin(radians(p.x - r.x) / 2) ^ 2)) AS distance_m
    FROM shape_anchors r LEFT JOIN point_places p ON place IN ('city', 'town', 'village', 'hamlet') AND name != ''
    WHERE source = 'raw road'
    QUALIFY place_id IS NULL OR distance_m <= min(distance_m) OVER (PARTITION BY id) + 1e-6
)
FROM tied QUALIFY row_number() OVER (PARTITION BY road_id ORDER BY place_id) = 1
