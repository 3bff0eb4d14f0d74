-- Each stored road once for each unit that it records.
-- uses: road_rows
FROM (SELECT DISTINCT id, name, metres, unnest([2, 4, 6, 7, 8, 9, 10]) AS hierarchy_level, unnest(chain) AS unit_id
      FROM road_rows)
WHERE unit_id IS NOT NULL
