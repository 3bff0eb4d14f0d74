-- Each request once, with the fields that it gives in normal form and its position if that is usable.
SELECT DISTINCT request_id, nullif(lower(trim(COLUMNS('^(locality|neighborhood|city|province|street)$'), ' ')), ''),
       lon AS x, lat AS y, coalesce(lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90, false) AS has_position
FROM address_requests
