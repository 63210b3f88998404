-- Per landed file: tenant, year and pull time read from its path, and whether every row agrees.
WITH r AS (
    SELECT filename, file_row_number, tenant_code, api_year, pull_timestamp FROM student_records
    UNION ALL SELECT filename, file_row_number, tenant_code, api_year, pull_timestamp FROM attendance_records
    UNION ALL SELECT filename, file_row_number, tenant_code, api_year, pull_timestamp FROM outcome_records
    UNION ALL SELECT filename, file_row_number, tenant_code, api_year, pull_timestamp FROM delete_records
),
p AS (
    SELECT *, nullif(regexp_extract(filename, 'tenant_code=([^/]+)', 1), '') AS path_tenant,
           try_cast(nullif(regexp_extract(filename, 'api_year=([^/]+)', 1), '') AS INT) AS path_year,
           try_strptime(nullif(regexp_extract(filename, '(\d{8}T\d{6})-p[^/]*$', 1), ''), '%Y%m%dT%H%M%S') AS path_pull
    FROM r
)
SELECT filename, any_value(path_tenant) AS path_tenant, any_value(path_year) AS path_year,
       any_value(path_pull) AS path_pull, count(DISTINCT file_row_number) AS rows,
       bool_and(coalesce(path_tenant = tenant_code AND path_year = api_year
                         AND path_pull = date_trunc('second', pull_timestamp), false)) AS consistent
FROM p GROUP BY filename
