-- Tenant-years whose last successful load is newer than their last successful production build.
WITH l AS (
    SELECT tenant_code, api_year, max(finished_at) AS last_load FROM run_log
    WHERE stage = 'load' AND status = 'success' GROUP BY ALL
),
b AS (
    SELECT tenant_code, api_year, max(finished_at) AS last_build FROM run_log
    WHERE stage = 'build' AND status = 'success' AND mode = 'prod' GROUP BY ALL
)
SELECT l.tenant_code, l.api_year, l.last_load, b.last_build
FROM l LEFT JOIN b USING (tenant_code, api_year)
WHERE l.last_load IS NOT NULL AND (b.last_build IS NULL OR l.last_load > b.last_build)
