-- Builds, outcomes, last success and longest duration per tenant, year and target.
SELECT tenant_code, api_year, mode,
       count(*) AS builds,
       count(*) FILTER (WHERE status = 'success') AS succeeded,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'running') AS running,
       max(finished_at) FILTER (WHERE status = 'success') AS last_success_at,
       max(date_diff('second', started_at, finished_at)) FILTER (WHERE finished_at IS NOT NULL) AS longest_seconds
FROM run_log WHERE stage = 'build'
GROUP BY ALL
