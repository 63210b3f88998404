-- Student record counts of the tenants granted to researcher_a on 2025-01-01.
WITH g AS (
    SELECT DISTINCT tenant_code FROM access_grants
    WHERE principal = 'researcher_a' AND granted_at <= TIMESTAMP '2025-01-01 00:00:00'
      AND (revoked_at IS NULL OR revoked_at > TIMESTAMP '2025-01-01 00:00:00')
)
SELECT s.tenant_code, s.api_year, count(*) AS rows
FROM student_records s JOIN g USING (tenant_code)
GROUP BY ALL
