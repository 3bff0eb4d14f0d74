-- uses: graph_ancestors
WITH rooted AS (
    SELECT descendant_id AS id, hops AS depth, ancestor_id AS root_id
    FROM (FROM graph_ancestors UNION ALL SELECT id, id, 0 FROM admin_vertices)
    WHERE ancestor_id IN (SELECT id FROM admin_vertices WHERE labels LIKE '%Country%')
    QUALIFY row_number() OVER (PARTITION BY descendant_id ORDER BY hops, ancestor_id) = 1
),
mutual AS (
    SELECT ancestor_id, descendant_id FROM graph_ancestors
    INTERSECT SELECT descendant_id, ancestor_id FROM graph_ancestors
)
SELECT id, (SELECT count(*) FROM graph_ancestors WHERE descendant_id = id AND hops = 1) AS n_parents, depth, root_id,
       id IN (SELECT ancestor_id FROM mutual) AS on_cycle
FROM admin_vertices LEFT JOIN rooted USING (id)
