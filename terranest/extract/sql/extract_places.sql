-- uses: extract_node_places, extract_way_places
FROM extract_node_places UNION ALL FROM extract_way_places
