-- Whether each calendar date is a school day, and how many events its current records list.

WITH valid AS (
    SELECT *, json_extract_string(v, '$.id') AS rid FROM edorg_records
    WHERE name = 'calendarDates' AND v IS NOT NULL AND (CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END)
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
), per_record AS (
    SELECT tenant_code, api_year,
           json_extract_string(v, '$.calendarReference.calendarCode') AS calendar_code,
           try_cast(json_extract_string(v, '$.calendarReference.schoolId') AS BIGINT) AS school_id,
           try_cast(json_extract_string(v, '$.date') AS DATE) AS date,
           coalesce(json_array_length(v, '$.calendarEvents'), 0) AS n,
           list_has_any(coalesce(json_extract_string(v, '$.calendarEvents[*].calendarEventDescriptor'), []),
                        ['uri://ed-fi.org/CalendarEventDescriptor#Instructional day',
                         'uri://ed-fi.org/CalendarEventDescriptor#Make-up day',
                         'uri://ed-fi.org/CalendarEventDescriptor#Student late arrival/early dismissal']) AS school
    FROM cur
)
SELECT tenant_code, api_year, calendar_code, school_id, date, bool_or(school) AS is_school_day, sum(n)::INT AS events
FROM per_record GROUP BY ALL
