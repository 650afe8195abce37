-- Base, review and archive names of every landed path.
SELECT path, regexp_extract(path, '[^/]*$') AS base_name,
       'DUPLICATE_' || regexp_extract(path, '[^/]*$') AS review_name,
       'OVERRIDE_' || regexp_extract(path, '[^/]*$') AS archive_name
FROM claim_files
