-- Current school enrollments less no-shows and invalid enrollments.

WITH valid AS (
    SELECT *, json_extract_string(v, '$.id') AS rid FROM student_records
    WHERE name = 'studentSchoolAssociations' AND v IS NOT NULL AND (CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END)
      AND ltrim(v) LIKE '{%' AND rtrim(v) LIKE '%}'
),
latest AS (
    SELECT * FROM valid WHERE rid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tenant_code, api_year, name, rid
                               ORDER BY pull_timestamp DESC, filename DESC, file_row_number DESC) = 1
),
tomb AS (
    SELECT tenant_code, api_year, name, json_extract_string(v, '$.id') AS rid, max(pull_timestamp) AS deleted_at
    FROM delete_records WHERE v IS NOT NULL AND json_valid(v) GROUP BY ALL
),
cur AS (
    SELECT l.* FROM latest l LEFT JOIN tomb t USING (tenant_code, api_year, name, rid)
    WHERE t.deleted_at IS NULL OR t.deleted_at < l.pull_timestamp
), e AS (
    SELECT tenant_code, api_year, rid AS record_id,
           json_extract_string(v, '$.studentReference.studentUniqueId') AS student_unique_id,
           try_cast(json_extract_string(v, '$.schoolReference.schoolId') AS BIGINT) AS school_id,
           try_cast(json_extract_string(v, '$.entryDate') AS DATE) AS entry_date,
           try_cast(json_extract_string(v, '$.exitWithdrawDate') AS DATE) AS exit_date,
           regexp_extract(json_extract_string(v, '$.exitWithdrawTypeDescriptor'), '[^#]*$') AS withdraw_code,
           regexp_extract(json_extract_string(v, '$.entryGradeLevelDescriptor'), '[^#]*$') AS entry_grade_level
    FROM cur
)
SELECT * FROM e WHERE withdraw_code IS NULL OR withdraw_code NOT IN ('No show', 'Invalid enrollment')
