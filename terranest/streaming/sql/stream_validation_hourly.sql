-- uses: timed_requests, address_validation
SELECT to_timestamp(micros // 3600000000 * 3600) AS hour_start, status, count(*) AS n_requests,
       count(*) FILTER (delay > 3600000000) AS n_late
FROM timed_requests JOIN address_validation USING (request_id) GROUP BY ALL
