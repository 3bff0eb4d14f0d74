-- uses: all_elements
WITH tagged AS (
    SELECT element_type, count(*) OVER (PARTITION BY element_type) AS total, unnest(map_entries(tags)) AS tag
    FROM all_elements
)
SELECT element_type, tag.key AS tag_key, sum(n)::bigint AS n_elements, sum(n) / total AS share, count(*) AS n_values,
       first(tag.value ORDER BY n DESC, tag.value) AS top_value, max(n) AS top_count
FROM (SELECT element_type, total, tag, count(*) AS n FROM tagged GROUP BY ALL)
GROUP BY element_type, tag.key, total
