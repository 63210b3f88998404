-- Attendance events by reason and code, per school and month.
WITH pulled AS (
    SELECT * FROM attendance_records WHERE name IN ('studentSchoolAttendanceEvents', 'studentSectionAttendanceEvents')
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
)
SELECT tenant_code, api_year, name,
       try_cast(json_extract_string(v, CASE WHEN name LIKE '%School%' THEN '$.schoolReference.schoolId'
                                            ELSE '$.sectionReference.schoolId' END) AS BIGINT) AS school_id,
       date_trunc('month', try_cast(json_extract_string(v, '$.eventDate') AS DATE))::DATE AS month,
       nullif(lower(trim(json_extract_string(v, '$.attendanceEventReason'), E' \t\r\n')), '') AS reason,
       json_extract_string(v, '$.attendanceEventCategoryDescriptor') AS descriptor,
       count(*) AS events, count(DISTINCT json_extract_string(v, '$.studentReference.studentUniqueId')) AS students
FROM cur GROUP BY ALL
