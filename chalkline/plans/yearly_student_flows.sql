-- Where students are one year later: continued, left or entered.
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
),
place AS (
    SELECT * FROM e WHERE student_unique_id IS NOT NULL
        AND (withdraw_code IS NULL OR withdraw_code NOT IN ('No show', 'Invalid enrollment'))
    QUALIFY row_number() OVER (PARTITION BY tenant_code, api_year, student_unique_id
                               ORDER BY entry_date DESC NULLS LAST, record_id DESC) = 1
),
years AS (
    SELECT DISTINCT a.tenant_code, a.api_year FROM place a JOIN place b ON a.tenant_code = b.tenant_code AND a.api_year + 1 = b.api_year
),
earlier AS (SELECT p.* FROM place p JOIN years y USING (tenant_code, api_year)),
later AS (SELECT p.* REPLACE (p.api_year - 1 AS api_year) FROM place p JOIN years y ON p.tenant_code = y.tenant_code AND p.api_year - 1 = y.api_year)
SELECT coalesce(a.tenant_code, b.tenant_code) AS tenant_code, coalesce(a.api_year, b.api_year) AS api_year,
       CASE WHEN b.record_id IS NULL THEN 'left' WHEN a.record_id IS NULL THEN 'entered' ELSE 'continued' END AS movement,
       a.school_id, a.entry_grade_level AS grade_level, b.school_id AS next_school_id, b.entry_grade_level AS next_grade_level,
       count(*) AS students
FROM earlier a FULL JOIN later b USING (tenant_code, api_year, student_unique_id) GROUP BY ALL
