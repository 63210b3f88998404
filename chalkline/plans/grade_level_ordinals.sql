-- Grade level labels of current enrollments with their ordinal and count.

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
), levels(grade_level, grade_level_integer) AS (
    VALUES ('Infant/toddler', -3), ('Early Education', -2), ('Preschool', -1), ('Prekindergarten', -1),
           ('Preschool/Prekindergarten', -1), ('Transitional Kindergarten', -1), ('Kindergarten', 0),
           ('First grade', 1), ('Second grade', 2), ('Third grade', 3), ('Fourth grade', 4), ('Fifth grade', 5),
           ('Sixth grade', 6), ('Seventh grade', 7), ('Eighth grade', 8), ('Ninth grade', 9), ('Tenth grade', 10),
           ('Eleventh grade', 11), ('Twelfth grade', 12), ('Grade 13', 13), ('Postsecondary', 20),
           ('Adult Education', 30)
),
g AS (
    SELECT tenant_code, api_year, regexp_extract(json_extract_string(v, '$.entryGradeLevelDescriptor'), '[^#]*$') AS grade_level
    FROM cur
)
SELECT tenant_code, api_year, grade_level, l.grade_level_integer, count(*) AS enrollments
FROM g LEFT JOIN levels l USING (grade_level) GROUP BY ALL
