-- uses: place_distances
SELECT id, name, min(other_id) AS duplicate_of, arg_min(metres, other_id) AS distance_m, count(*) AS n_twins
FROM place_distances WHERE name = other_name AND name != '' AND metres <= 500
GROUP BY id, name HAVING duplicate_of < id
