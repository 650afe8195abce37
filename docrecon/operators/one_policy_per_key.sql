-- One policy per normalised reference: the register line with the smallest line_no.
WITH register AS (
    SELECT upper(trim(reference_no, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS k, *
    FROM policy_register
)
SELECT k AS reference_no, policyholder, policy_type, policy_status, coverage_limit, effective_date, line_no
FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY line_no) AS rn FROM register
      WHERE k IS NOT NULL AND k <> '')
WHERE rn = 1
