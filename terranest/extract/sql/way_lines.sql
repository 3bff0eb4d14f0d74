-- uses: way_steps
SELECT id, arg_min(node, step) AS first_node, arg_max(node, step) AS last_node, first_node = last_node AS is_closed,
       count(*) FILTER (x IS DISTINCT FROM x0 OR y IS DISTINCT FROM y0)::int AS n_vertices,
       sum(sqrt((x - x0) ^ 2 + (y - y0) ^ 2)) AS planar_length,
       min(x) AS xmin, min(y) AS ymin, max(x) AS xmax, max(y) AS ymax
FROM way_steps GROUP BY id HAVING n_vertices >= 2
