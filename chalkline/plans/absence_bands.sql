-- Absence level, label and colour of each student-school-year from its attendance rate.
WITH rates AS (
WITH docs AS (
    SELECT * FROM edorg_records WHERE name = 'calendarDates'
    UNION ALL SELECT * FROM student_records WHERE name = 'studentSchoolAssociations'
    UNION ALL SELECT * FROM attendance_records WHERE name = 'studentSchoolAttendanceEvents'
),
valid AS (
    SELECT *, json_extract_string(v, '$.id') AS rid FROM docs
    WHERE v IS NOT NULL AND (CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END)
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
cal_events AS (
    SELECT c.tenant_code, c.api_year,
           try_cast(json_extract_string(c.v, '$.calendarReference.schoolId') AS BIGINT) AS school_id,
           try_cast(json_extract_string(c.v, '$.date') AS DATE) AS d,
           e.value AS ev
    FROM cur c, LATERAL (SELECT unnest(json_extract_string(c.v, '$.calendarEvents[*].calendarEventDescriptor')) AS value) e
    WHERE c.name = 'calendarDates'
),
school_day AS (
    SELECT DISTINCT tenant_code, api_year, school_id, d FROM cal_events
    WHERE ev IN ('uri://ed-fi.org/CalendarEventDescriptor#Instructional day',
                 'uri://ed-fi.org/CalendarEventDescriptor#Make-up day',
                 'uri://ed-fi.org/CalendarEventDescriptor#Student late arrival/early dismissal')
),
enr AS (
    SELECT tenant_code, api_year,
           json_extract_string(v, '$.studentReference.studentUniqueId') AS student,
           try_cast(json_extract_string(v, '$.schoolReference.schoolId') AS BIGINT) AS school_id,
           try_cast(json_extract_string(v, '$.entryDate') AS DATE) AS entry_date,
           try_cast(json_extract_string(v, '$.exitWithdrawDate') AS DATE) AS exit_date,
           regexp_extract(json_extract_string(v, '$.exitWithdrawTypeDescriptor'), '[^#]*$') AS wd
    FROM cur WHERE name = 'studentSchoolAssociations'
),
days AS (
    SELECT DISTINCT e.tenant_code, e.api_year, e.student, e.school_id, s.d
    FROM enr e JOIN school_day s
      ON s.tenant_code = e.tenant_code AND s.api_year = e.api_year AND s.school_id = e.school_id
     AND s.d >= e.entry_date AND (e.exit_date IS NULL OR s.d <= e.exit_date)
    WHERE e.wd IS NULL OR e.wd NOT IN ('No show', 'Invalid enrollment')
),
ev AS (
    SELECT tenant_code, api_year,
           json_extract_string(v, '$.studentReference.studentUniqueId') AS student,
           try_cast(json_extract_string(v, '$.schoolReference.schoolId') AS BIGINT) AS school_id,
           try_cast(json_extract_string(v, '$.eventDate') AS DATE) AS d,
           json_extract_string(v, '$.attendanceEventCategoryDescriptor') AS descr
    FROM cur WHERE name = 'studentSchoolAttendanceEvents'
),
ev_w AS (
    SELECT tenant_code, api_year, student, school_id, d,
           CASE WHEN descr = 'uri://ed-fi.org/AttendanceEventCategoryDescriptor#Excused Absence' THEN 1
                WHEN descr = 'uri://ed-fi.org/AttendanceEventCategoryDescriptor#Unexcused Absence' THEN 1
                ELSE 0 END AS w,
           CASE WHEN descr = 'uri://ed-fi.org/AttendanceEventCategoryDescriptor#Excused Absence' THEN 'Excused'
                WHEN descr = 'uri://ed-fi.org/AttendanceEventCategoryDescriptor#Unexcused Absence' THEN 'Unexcused'
                END AS excusal,
           regexp_extract(descr, '[^#]*$') AS code
    FROM ev
),
day_ev AS (
    SELECT * FROM ev_w
    QUALIFY row_number() OVER (PARTITION BY tenant_code, api_year, student, school_id, d ORDER BY w DESC, code) = 1
)
SELECT d.tenant_code, d.api_year, d.student AS student_unique_id, d.school_id,
       count(*) AS days_enrolled,
       sum(coalesce(e.w, 0)) AS days_absent,
       sum(CASE WHEN e.excusal = 'Excused' THEN e.w ELSE 0 END) AS days_excused,
       sum(CASE WHEN e.excusal = 'Unexcused' THEN e.w ELSE 0 END) AS days_unexcused,
       count(*) - sum(coalesce(e.w, 0)) AS days_attended,
       100.0 * (count(*) - sum(coalesce(e.w, 0))) / count(*) AS attendance_rate
FROM days d LEFT JOIN day_ev e USING (tenant_code, api_year, student, school_id, d)
GROUP BY ALL
)
SELECT tenant_code, api_year, student_unique_id, school_id, attendance_rate,
       CASE WHEN attendance_rate > 95 THEN 1 WHEN attendance_rate > 90 THEN 2 WHEN attendance_rate > 80 THEN 3 ELSE 4 END AS level_numeric,
       CASE WHEN attendance_rate > 95 THEN '1 - Satisfactory Attendance' WHEN attendance_rate > 90 THEN '2 - At Risk Attendance'
            WHEN attendance_rate > 80 THEN '3 - Moderate Chronic Absence' ELSE '4 - Severe Chronic Absence' END AS level_label,
       CASE WHEN attendance_rate > 95 THEN 'green' WHEN attendance_rate > 90 THEN 'yellow'
            WHEN attendance_rate > 80 THEN 'orange' ELSE 'red' END AS level_color
FROM rates
