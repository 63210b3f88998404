-- Landed rows whose document is missing or is not one JSON object.
WITH t AS (
    SELECT 'edorg_records' AS source_table, * FROM edorg_records
    UNION ALL SELECT 'student_records', * FROM student_records
    UNION ALL SELECT 'attendance_records', * FROM attendance_records
    UNION ALL SELECT 'outcome_records', * FROM outcome_records
    UNION ALL SELECT 'delete_records', * FROM delete_records
    UNION ALL SELECT 'descriptor_records', * FROM descriptor_records
)
SELECT DISTINCT source_table, filename, file_row_number, tenant_code, api_year, name,
       CASE WHEN v IS NULL THEN 'missing' ELSE 'malformed' END AS reason
FROM t
WHERE v IS NULL OR NOT ((CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END) AND ltrim(v) LIKE '{%' AND rtrim(v) LIKE '%}')
