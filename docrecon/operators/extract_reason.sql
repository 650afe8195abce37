-- Reason text after the reason label, outer whitespace removed; null when absent or empty.
WITH docs AS (
    SELECT path, modificationTime AS ingested_time, content,
           regexp_extract(path, '[^/]*$') AS base
    FROM claim_files
    WHERE length > 0
), readable AS (
    SELECT path, ingested_time, replace(try(decode(content)), chr(12), '') AS t
    FROM docs
    WHERE base LIKE '%.pdf' AND NOT starts_with(base, '_') AND NOT starts_with(base, '.')
)
SELECT path, nullif(trim(regexp_extract(t, '(?i)Reason\s*(?:for\s*Claim)?\s*:\s*([^\n]+)', 1),
                       ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') AS claim_reason
FROM readable
WHERE t IS NOT NULL
