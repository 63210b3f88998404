-- Absence weight and excusal status of each current school attendance event.

WITH valid AS (
    SELECT *, json_extract_string(v, '$.id') AS rid FROM attendance_records
    WHERE name = 'studentSchoolAttendanceEvents' AND v IS NOT NULL AND (CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END)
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
           try_cast(json_extract_string(v, '$.eventDate') AS DATE) AS event_date,
           json_extract_string(v, '$.attendanceEventCategoryDescriptor') AS d
    FROM cur
),
p AS (
    SELECT *, regexp_extract(d, '[^#]*$') AS code,
           nullif(regexp_extract(split_part(d, '#', 1), '^(.*/)[^/]*$', 1), '') AS ns
    FROM e
)
SELECT tenant_code, api_year, record_id, student_unique_id, school_id, event_date, code,
       CASE WHEN d LIKE '%#%' THEN ns END AS namespace,
       CASE WHEN ns = 'uri://ed-fi.org/' AND code IN ('Excused Absence', 'Unexcused Absence') THEN 1.0 ELSE 0.0 END AS is_absent,
       CASE WHEN ns = 'uri://ed-fi.org/' AND code = 'Excused Absence' THEN 'Excused'
            WHEN ns = 'uri://ed-fi.org/' AND code = 'Unexcused Absence' THEN 'Unexcused' END AS excusal_status,
       coalesce(ns = 'uri://ed-fi.org/' AND code IN ('In Attendance', 'Excused Absence', 'Unexcused Absence',
                                                      'Tardy', 'Early departure', 'Partial'), false) AS mapped
FROM p
