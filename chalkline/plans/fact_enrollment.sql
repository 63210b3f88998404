-- Valid school enrollments and current section enrollments with an active flag on 2025-03-01.
WITH valid AS (
    SELECT *, json_extract_string(v, '$.id') AS rid FROM student_records
    WHERE name IN ('studentSchoolAssociations', 'studentSectionAssociations')
      AND v IS NOT NULL AND (CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END)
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
),
e AS (
    SELECT tenant_code, api_year, 'school' AS kind, rid AS record_id,
           json_extract_string(v, '$.studentReference.studentUniqueId') AS student_unique_id,
           try_cast(json_extract_string(v, '$.schoolReference.schoolId') AS BIGINT) AS school_id,
           CAST(NULL AS VARCHAR) AS section_identifier,
           try_cast(json_extract_string(v, '$.entryDate') AS DATE) AS begin_date,
           try_cast(json_extract_string(v, '$.exitWithdrawDate') AS DATE) AS end_date
    FROM cur WHERE name = 'studentSchoolAssociations'
      AND coalesce(regexp_extract(json_extract_string(v, '$.exitWithdrawTypeDescriptor'), '[^#]*$')
                   NOT IN ('No show', 'Invalid enrollment'), true)
    UNION ALL
    SELECT tenant_code, api_year, 'section', rid,
           json_extract_string(v, '$.studentReference.studentUniqueId'),
           try_cast(json_extract_string(v, '$.sectionReference.schoolId') AS BIGINT),
           json_extract_string(v, '$.sectionReference.sectionIdentifier'),
           try_cast(json_extract_string(v, '$.beginDate') AS DATE),
           try_cast(json_extract_string(v, '$.endDate') AS DATE)
    FROM cur WHERE name = 'studentSectionAssociations'
)
SELECT *, coalesce(begin_date <= DATE '2025-03-01' AND (end_date IS NULL OR end_date >= DATE '2025-03-01'), false) AS is_active
FROM e
