-- Newest pulled version of each attendance record, its number of versions and whether it changed.
WITH valid AS (
    SELECT *, json_extract_string(v, '$.id') AS rid FROM attendance_records
    WHERE v IS NOT NULL AND (CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END)
      AND ltrim(v) LIKE '{%' AND rtrim(v) LIKE '%}'
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY tenant_code, api_year, name, rid
                                 ORDER BY pull_timestamp DESC, filename DESC, file_row_number DESC) AS rn,
           count(DISTINCT (filename, file_row_number)) OVER (PARTITION BY tenant_code, api_year, name, rid) AS versions,
           count(DISTINCT v) OVER (PARTITION BY tenant_code, api_year, name, rid) > 1 AS changed
    FROM valid WHERE rid IS NOT NULL
)
SELECT tenant_code, api_year, name, rid AS record_id, filename, file_row_number, pull_timestamp, versions, changed
FROM ranked WHERE rn = 1
