FROM (VALUES (2, 'country', NULL), (4, 'province', 2), (6, 'city', 4), (7, 'municipality', 6),
             (8, 'neighborhood', 7), (9, 'locality', 8), (10, 'bloc', 9)) t(hierarchy_level, level_name, parent_level)
