-- Sections, students and seats per teacher and session.
WITH pulled AS (
    SELECT * FROM edorg_records WHERE name = 'staffSectionAssociations'
    UNION ALL SELECT * FROM student_records WHERE name = 'studentSectionAssociations'
),
valid AS (
    SELECT * REPLACE (CASE WHEN json_valid(v) THEN v END AS v), json_extract_string(CASE WHEN json_valid(v) THEN v END, '$.id') AS rid
    FROM pulled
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
member AS (
    SELECT DISTINCT tenant_code, api_year, json_extract_string(v, '$.staffReference.staffUniqueId') AS staff,
           json_extract_string(v, '$.studentReference.studentUniqueId') AS student,
           json_extract_string(v, '$.sectionReference.schoolId')::BIGINT AS school_id,
           json_extract_string(v, '$.sectionReference.sessionName') AS session_name,
           [json_extract_string(v, '$.sectionReference.' || f) FOR f IN
            ['schoolId', 'schoolYear', 'sessionName', 'localCourseCode', 'sectionIdentifier']] AS section
    FROM cur
),
whole AS (SELECT * FROM member WHERE len(list_filter(section, lambda x: x IS NULL)) = 0)
SELECT t.tenant_code, t.api_year, t.staff AS staff_unique_id, t.school_id, t.session_name,
       count(DISTINCT t.section) AS sections, count(DISTINCT s.student) AS students,
       count(DISTINCT CASE WHEN s.student IS NOT NULL THEN (s.student, s.section) END) AS seats
FROM whole t LEFT JOIN whole s
  ON s.student IS NOT NULL AND t.tenant_code = s.tenant_code AND t.api_year = s.api_year AND t.section = s.section
WHERE t.staff IS NOT NULL GROUP BY ALL
