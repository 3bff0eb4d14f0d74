SELECT hierarchy_level, count(*) AS cnt FROM osm_boundaries GROUP BY ALL
