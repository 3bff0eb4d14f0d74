-- uses: updated_elements
SELECT element_type, id, version_no, lon, lat,
       if(refs IS NULL, NULL, concat(array_to_string(refs, ','))) AS refs,
       if(members IS NULL, NULL, concat(array_to_string([concat_ws(':', m.type, m.ref, m.role) FOR m IN members], ',')))
           AS members,
       concat(array_to_string([k || '=' || tags[k] FOR k IN list_sort(map_keys(tags))], chr(10))) AS tags
FROM updated_elements
