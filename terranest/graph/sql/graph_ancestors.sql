-- uses: has_child_edges
WITH RECURSIVE walks(path) AS (
    SELECT [id] FROM admin_vertices
    UNION
    SELECT path || [child_id] FROM walks JOIN has_child_edges ON parent_id = path[-1]
    WHERE NOT list_contains(path, child_id)
)
SELECT path[1] AS ancestor_id, path[-1] AS descendant_id, min(len(path) - 1)::int AS hops
FROM walks WHERE len(path) > 1 GROUP BY ALL
