-- Content keys submitted at least twice, with the original's path and reference and the time span.
WITH docs AS (
    SELECT path, modificationTime AS ingested_time, content, regexp_extract(path, '[^/]*$') AS base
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
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY surrogate_key ORDER BY ingested_time, path) AS rn,
           count(*) OVER (PARTITION BY surrogate_key) AS submissions,
           min(ingested_time) OVER (PARTITION BY surrogate_key) AS first_time,
           max(ingested_time) OVER (PARTITION BY surrogate_key) AS last_time
    FROM keyed
)
SELECT surrogate_key, submissions, path AS original_path, first_time, last_time, reference_no
FROM ranked
WHERE rn = 1 AND submissions >= 2
