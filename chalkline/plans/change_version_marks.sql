-- Highest successfully loaded change version per tenant, year, resource and mode.
SELECT tenant_code, api_year, name, mode, max(change_version) AS mark, max(finished_at) AS loaded_at, count(*) AS loads
FROM run_log
WHERE stage = 'load' AND status = 'success' AND change_version IS NOT NULL
GROUP BY ALL
