-- uses: level_histogram, table_sizes, orphan_counts
SELECT 'levels' AS report, hierarchy_level::varchar AS item, cnt FROM level_histogram
UNION ALL SELECT 'sizes', * FROM table_sizes
UNION ALL SELECT 'orphans', * FROM orphan_counts
