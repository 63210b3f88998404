-- Stretches of time in which a record had the same document.
WITH pulls AS (
    SELECT tenant_code, api_year, name, pull_timestamp, filename, file_row_number, v, false AS gone FROM edorg_records
    UNION ALL SELECT tenant_code, api_year, name, pull_timestamp, filename, file_row_number, v, false FROM student_records
    UNION ALL SELECT tenant_code, api_year, name, pull_timestamp, filename, file_row_number, v, false FROM attendance_records
    UNION ALL SELECT tenant_code, api_year, name, pull_timestamp, filename, file_row_number, v, false FROM outcome_records
    UNION ALL SELECT tenant_code, api_year, name, pull_timestamp, filename, file_row_number, v, true FROM delete_records
), events AS (
    SELECT tenant_code, api_year, name, json_extract_string(v, '$.id') AS record_id, pull_timestamp, CASE WHEN NOT gone THEN v END AS v
    FROM pulls WHERE (CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END) AND json_extract_string(v, '$.id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tenant_code, api_year, name, record_id, pull_timestamp
                               ORDER BY gone DESC, filename DESC, file_row_number DESC) = 1
), changes AS (
    SELECT * FROM events
    QUALIFY v IS DISTINCT FROM lag(v) OVER (PARTITION BY tenant_code, api_year, name, record_id ORDER BY pull_timestamp)
), spans AS (
    SELECT tenant_code, api_year, name, record_id, pull_timestamp AS valid_from, v,
           lead(pull_timestamp) OVER (PARTITION BY tenant_code, api_year, name, record_id ORDER BY pull_timestamp) AS valid_to
    FROM changes
)
SELECT * FROM spans WHERE v IS NOT NULL
