SELECT id, lower(trim(name, ' ')) AS name, hierarchy_level FROM osm_boundaries WHERE hierarchy_level = 2
