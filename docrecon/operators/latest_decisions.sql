-- The decision in force per path: latest time, then larger auditor code, then larger status.
WITH d AS (
    SELECT DISTINCT path, new_status, auditor_comment, audited_by, audited_time FROM audit_decisions
)
SELECT path, new_status, auditor_comment, audited_by, audited_time, decisions
FROM (SELECT *, count(*) OVER (PARTITION BY path) AS decisions,
             row_number() OVER (PARTITION BY path ORDER BY audited_time DESC, audited_by DESC, new_status DESC,
                                auditor_comment DESC NULLS LAST) AS rn
      FROM d)
WHERE rn = 1
