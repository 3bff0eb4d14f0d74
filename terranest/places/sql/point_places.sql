SELECT id AS place_id, lower(trim(place, ' ')) AS place, lower(trim(name, ' ')) AS name,
       geom.parts[1][1][1].x AS x, geom.parts[1][1][1].y AS y
FROM osm_places WHERE geom.kind = 'point'
