-- uses: timed_requests, reverse_geocode
SELECT make_timestamp(micros)::date AS request_date, city_id, count(*) AS n_requests, count(DISTINCT app_id) AS n_apps
FROM timed_requests JOIN reverse_geocode USING (request_id) WHERE city_id IS NOT NULL GROUP BY ALL
