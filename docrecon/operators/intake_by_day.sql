-- Files landed per UTC day: all files, documents, readable and unreadable documents, skipped files.
WITH f AS (
    SELECT CAST(timezone('UTC', modificationTime) AS DATE) AS day,
           regexp_extract(path, '[^/]*$') LIKE '%.pdf'
               AND NOT starts_with(regexp_extract(path, '[^/]*$'), '_')
               AND NOT starts_with(regexp_extract(path, '[^/]*$'), '.')
               AND length > 0 AS is_doc,
           try(decode(content)) IS NOT NULL AS is_text
    FROM claim_files
)
SELECT day, count(*) AS files, count(*) FILTER (WHERE is_doc) AS documents,
       count(*) FILTER (WHERE is_doc AND is_text) AS readable,
       count(*) FILTER (WHERE is_doc AND NOT is_text) AS unreadable,
       count(*) - count(*) FILTER (WHERE is_doc) AS skipped
FROM f
GROUP BY day
