-- Normalised keys on two or more register lines, with the number of distinct attribute versions.
WITH register AS (
    SELECT upper(trim(reference_no, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS k, *
    FROM policy_register
)
SELECT k AS reference_no, count(*) AS lines,
       count(DISTINCT row(policyholder, policy_type, policy_status, coverage_limit, effective_date)) AS versions,
       min(line_no) AS first_line_no
FROM register
WHERE k IS NOT NULL AND k <> ''
GROUP BY k
HAVING count(*) >= 2
