-- Record counts of successful loads beside the rows that landed, per pull.
WITH rows_landed AS (
    SELECT tenant_code, api_year, name, 'resources' AS mode, pull_timestamp, filename, file_row_number FROM edorg_records
    UNION ALL SELECT tenant_code, api_year, name, 'resources', pull_timestamp, filename, file_row_number FROM student_records
    UNION ALL SELECT tenant_code, api_year, name, 'resources', pull_timestamp, filename, file_row_number FROM attendance_records
    UNION ALL SELECT tenant_code, api_year, name, 'resources', pull_timestamp, filename, file_row_number FROM outcome_records
    UNION ALL SELECT tenant_code, api_year, name, 'deletes', pull_timestamp, filename, file_row_number FROM delete_records
    UNION ALL SELECT tenant_code, api_year, name, 'descriptors', pull_timestamp, filename, file_row_number FROM descriptor_records
), landed AS (
    SELECT tenant_code, api_year, name, mode, pull_timestamp AS pulled_at, count(DISTINCT (filename, file_row_number)) AS n
    FROM rows_landed GROUP BY ALL
), logged AS (
    SELECT tenant_code, api_year, name, mode, started_at AS pulled_at, sum(record_count)::BIGINT AS n
    FROM run_log WHERE stage = 'load' AND status = 'success' GROUP BY ALL
)
SELECT coalesce(a.tenant_code, b.tenant_code) AS tenant_code, coalesce(a.api_year, b.api_year) AS api_year,
       coalesce(a.name, b.name) AS name, coalesce(a.mode, b.mode) AS mode, coalesce(a.pulled_at, b.pulled_at) AS pulled_at,
       b.n AS logged_records, coalesce(a.n, 0) AS landed_records, coalesce(a.n = b.n, false) AS is_complete
FROM landed a FULL JOIN logged b
  ON a.tenant_code = b.tenant_code AND a.api_year = b.api_year AND a.name IS NOT DISTINCT FROM b.name
 AND a.mode IS NOT DISTINCT FROM b.mode AND a.pulled_at = b.pulled_at
