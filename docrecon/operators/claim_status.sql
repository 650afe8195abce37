-- Status of the first reconciliation rule that fires, per readable document.
WITH docs AS (
    SELECT path, modificationTime AS ingested_time, content,
           regexp_extract(path, '[^/]*$') AS base
    FROM claim_files
    WHERE length > 0
), readable AS (
    SELECT path, ingested_time, replace(try(decode(content)), chr(12), '') AS t
    FROM docs
    WHERE base LIKE '%.pdf' AND NOT starts_with(base, '_') AND NOT starts_with(base, '.')
), fields AS (
    SELECT path, ingested_time,
        nullif(upper(regexp_extract(t, '(?i)Reference\s*(?:Number|No)?\s*:\s*([A-Z0-9-]+)', 1)), '') AS reference_no,
        nullif(trim(regexp_extract(t, '(?i)(?:Claimant\s*(?:Name)?|Name)\s*:\s*([A-Za-z \t.''-]+)', 1), ' ' || chr(9)), '') AS claimant,
        coalesce(nullif(regexp_extract(t, '(?i)(?:Claim\s*)?Date\s*:\s*(\d{4}-\d{2}-\d{2})', 1), ''),
                 nullif(regexp_extract(t, '(?i)(?:Claim\s*)?Date\s*:\s*(\d{2}/\d{2}/\d{4})', 1), '')) AS claim_date,
        TRY_CAST(nullif(replace(regexp_extract(t, '(?i)(?:Claim\s*)?Amount\s*:\s*\$?([\d,]+(?:\.\d{2})?)', 1), ',', ''), '')
                 AS DECIMAL(18, 2)) AS claim_amount
    FROM readable
    WHERE t IS NOT NULL
), keyed AS (
    SELECT *, sha256(coalesce(reference_no, '') || '||' || coalesce(lower(claimant), '') || '||' ||
                     coalesce(claim_date, '') || '||' ||
                     coalesce(regexp_replace(CAST(claim_amount AS VARCHAR), '0$', ''), '')) AS surrogate_key
    FROM fields
), flagged AS (
    SELECT *, row_number() OVER (PARTITION BY surrogate_key ORDER BY ingested_time, path) > 1 AS is_duplicate
    FROM keyed
), register AS (
    SELECT upper(trim(reference_no, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS k,
           line_no, policyholder, policy_status, coverage_limit
    FROM policy_register
), policies AS (
    SELECT k AS reference_no, policyholder, policy_status, coalesce(coverage_limit, 0) AS coverage_limit
    FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY line_no) AS rn FROM register
          WHERE k IS NOT NULL AND k <> '')
    WHERE rn = 1
), joined AS (
    SELECT f.*, p.reference_no IS NOT NULL AS found, p.policyholder, p.policy_status, p.coverage_limit
    FROM flagged f LEFT JOIN policies p ON f.reference_no = p.reference_no
)
SELECT path, CASE
        WHEN is_duplicate THEN 'FLAGGED - DUPLICATE (UNDER REVIEW)'
        WHEN NOT found THEN 'REJECTED - POLICY NOT FOUND'
        WHEN NOT coalesce(lower(trim(policy_status, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'active', false)
            THEN 'REJECTED - POLICY EXPIRED'
        WHEN NOT coalesce(lower(claimant) = lower(trim(policyholder, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), false)
            THEN 'REJECTED - CLAIMANT MISMATCH'
        WHEN coalesce(claim_amount, 0) > coverage_limit THEN 'REJECTED - COVERAGE EXCEEDED'
        ELSE 'APPROVED'
    END AS claim_status
FROM joined
