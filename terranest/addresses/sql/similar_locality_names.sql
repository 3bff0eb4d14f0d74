WITH names AS (
    SELECT province_id, name, list_distinct([name[i : i + 2] FOR i IN range(1, length(name) - 1)]) AS grams
    FROM (SELECT DISTINCT province_id, name FROM admin_units WHERE hierarchy_level = 9 AND length(name) >= 3)
)
SELECT province_id, a.name AS name_a, b.name AS name_b,
       len(list_intersect(a.grams, b.grams)) / len(list_distinct(a.grams || b.grams)) AS similarity
FROM names a JOIN names b USING (province_id) WHERE a.name < b.name AND similarity >= 0.6
