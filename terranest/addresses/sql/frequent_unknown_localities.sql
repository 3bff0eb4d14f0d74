-- uses: forms
SELECT locality AS typed_name, count(*) AS n_requests
FROM forms ANTI JOIN admin_units ON name = locality AND hierarchy_level = 9
WHERE locality IS NOT NULL GROUP BY locality
QUALIFY n_requests >= 0.005 * sum(n_requests) OVER ()
