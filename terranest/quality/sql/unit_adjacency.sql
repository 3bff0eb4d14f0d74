-- uses: shape_edges
WITH edges AS (
    SELECT hierarchy_level, id, list_sort([(x1, y1), (x2, y2)]) AS ends, min(metres) AS metres
    FROM shape_edges WHERE source = 'boundary' AND degrees > 0 GROUP BY ALL
)
SELECT a.id AS id_a, b.id AS id_b, hierarchy_level, count(*) AS n_edges, sum(a.metres) AS border_m
FROM edges a JOIN edges b USING (hierarchy_level, ends) WHERE a.id < b.id GROUP BY ALL
