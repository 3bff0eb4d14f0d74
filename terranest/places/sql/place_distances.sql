-- The great-circle distance between every two point places.
-- uses: point_places
SELECT a.place_id AS id, a.name, b.place_id AS other_id, b.name AS other_name,
       2 * 6371008.8 * asin(sqrt(sin(radians(b.y - a.y) / 2) ^ 2
           + cos(radians(a.y)) * cos(radians(b.y)) * sin(radians(b.x - a.x) / 2) ^ 2)) AS metres
FROM point_places a JOIN point_places b ON a.place_id != b.place_id
