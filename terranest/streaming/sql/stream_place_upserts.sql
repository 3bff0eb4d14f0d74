-- uses: updated_elements
SELECT id, version_no, tags['place'] AS place, tags['name'] AS name, lon, lat
FROM updated_elements WHERE element_type = 'node' AND tags['place'] IS NOT NULL
