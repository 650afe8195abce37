-- Change requests once per change_seq, normalised, defaulted and marked valid or refused.
WITH c AS (
    SELECT DISTINCT ON (change_seq) * FROM policy_changes ORDER BY change_seq
), n AS (
    SELECT change_seq,
           upper(trim(reference_no, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS reference_no,
           CASE WHEN policyholder IS NULL THEN 'Unknown'
                ELSE trim(policyholder, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS policyholder,
           CASE WHEN policy_type IS NULL THEN 'General'
                ELSE trim(policy_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS policy_type,
           CASE WHEN policy_status IS NULL THEN 'Active'
                ELSE trim(policy_status, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS policy_status,
           coalesce(coverage_limit, 0) AS coverage_limit,
           coalesce(effective_date, DATE '2026-01-01') AS effective_date,
           policyholder AS given_holder, coverage_limit AS given_limit
    FROM c
)
SELECT change_seq, reference_no, policyholder, policy_type, policy_status, coverage_limit, effective_date,
       refusal IS NULL AS is_valid, refusal
FROM (SELECT *, CASE
          WHEN reference_no IS NULL OR reference_no = '' THEN 'blank key'
          WHEN reference_no = 'POL-' THEN 'bare prefix'
          WHEN given_holder IS NOT NULL AND policyholder = '' THEN 'blank holder'
          WHEN given_limit < 0 THEN 'negative limit'
      END AS refusal FROM n)
