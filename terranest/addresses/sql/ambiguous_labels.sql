-- uses: labelled_addresses
SELECT label, count(DISTINCT locality_id) AS n_localities, min(locality_id) AS lowest_id,
       max(locality_id) AS highest_id, count(DISTINCT municipality_id) AS n_municipalities
FROM labelled_addresses GROUP BY label HAVING n_localities > 1
