-- Grades whose letter differs from that of the version pulled just before.
WITH versions AS (
    SELECT DISTINCT tenant_code, api_year, filename, file_row_number, pull_timestamp, CASE WHEN json_valid(v) THEN v END AS v
    FROM outcome_records WHERE name = 'grades'
), letters AS (
    SELECT *, json_extract_string(v, '$.id') AS record_id, json_extract_string(v, '$.letterGradeEarned') AS new_letter,
           json_extract_string(v, '$.studentSectionAssociationReference.studentUniqueId') AS student_unique_id,
           json_extract_string(v, '$.studentSectionAssociationReference.sectionIdentifier') AS section_identifier,
           regexp_extract(json_extract_string(v, '$.gradeTypeDescriptor'), '[^#]*$') AS grade_type
    FROM versions
), compared AS (
    SELECT *, lag(new_letter) OVER w AS old_letter, lag(pull_timestamp) OVER w AS previous_at FROM letters WHERE record_id IS NOT NULL
    WINDOW w AS (PARTITION BY tenant_code, api_year, record_id ORDER BY pull_timestamp, filename, file_row_number)
)
SELECT * EXCLUDE (pull_timestamp, v), pull_timestamp AS changed_at FROM compared
WHERE previous_at IS NOT NULL AND nullif(upper(trim(new_letter)), '') IS DISTINCT FROM nullif(upper(trim(old_letter)), '')
