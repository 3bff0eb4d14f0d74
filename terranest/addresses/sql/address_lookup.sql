-- uses: address_units
WITH texts AS (
    SELECT DISTINCT request_id,
           [lower(trim(t, ' ')) FOR t IN string_split(free_text, ',') IF trim(t, ' ') != ''] AS terms
    FROM address_requests
),
scores AS (
    SELECT request_id, locality_id,
           max(len([n FOR n IN [locality_name, neighborhood_name, city_name, province_name] IF n IN terms]))::int
               AS score
    FROM texts JOIN address_units ON list_contains(terms, locality_name) GROUP BY ALL
),
topped AS (SELECT *, max(score) OVER (PARTITION BY request_id) AS top_score FROM scores)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, locality_id)::int AS rank_no,
       locality_id, score, count(*) FILTER (score = top_score) OVER (PARTITION BY request_id) AS n_best
FROM topped QUALIFY rank_no <= 3
