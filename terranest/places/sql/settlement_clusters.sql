-- uses: place_distances
WITH RECURSIVE neighbours AS (FROM place_distances WHERE metres <= 1000),
reached(place_id, origin) AS (
    SELECT place_id, place_id FROM point_places
    UNION SELECT other_id, origin FROM reached JOIN neighbours ON id = place_id WHERE origin < other_id
)
SELECT place_id AS id, cluster_id, count(*) OVER cluster AS n_places, avg(x) OVER cluster AS centre_x,
       avg(y) OVER cluster AS centre_y
FROM point_places JOIN (SELECT place_id, min(origin) AS cluster_id FROM reached GROUP BY ALL) USING (place_id)
WINDOW cluster AS (PARTITION BY cluster_id)
