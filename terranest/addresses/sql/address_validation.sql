-- uses: forms, address_units
WITH compared AS (
    SELECT request_id, locality, locality_id AS namesake,
           if((neighborhood IS NULL OR neighborhood = neighborhood_name) AND (city IS NULL OR city = city_name)
              AND (province IS NULL OR province = province_name), locality_id, NULL) AS match
    FROM forms LEFT JOIN address_units ON locality = locality_name
)
SELECT request_id,
       CASE WHEN locality IS NULL THEN 'incomplete' WHEN count(namesake) = 0 THEN 'unknown'
            WHEN count(match) = 0 THEN 'mismatch' WHEN count(DISTINCT match) = 1 THEN 'valid'
            ELSE 'ambiguous' END AS status,
       count(DISTINCT match) AS n_matches, if(status = 'valid', min(match), NULL) AS locality_id
FROM compared GROUP BY request_id, locality
