-- Current program associations of all program resources with their program type.
WITH valid AS (
    SELECT *, json_extract_string(v, '$.id') AS rid FROM student_records
    WHERE name IN ('studentSpecialEducationProgramAssociations', 'studentHomelessProgramAssociations',
                   'studentLanguageInstructionProgramAssociations', 'studentTitleIPartAProgramAssociations',
                   'studentMigrantEducationProgramAssociations', 'studentCTEProgramAssociations',
                   'studentSchoolFoodServiceProgramAssociations', 'studentProgramAssociations')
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
)
SELECT tenant_code, api_year, name, rid AS record_id,
       CASE name WHEN 'studentSpecialEducationProgramAssociations' THEN 'special_education'
                 WHEN 'studentHomelessProgramAssociations' THEN 'homeless'
                 WHEN 'studentLanguageInstructionProgramAssociations' THEN 'language_instruction'
                 WHEN 'studentTitleIPartAProgramAssociations' THEN 'title_i'
                 WHEN 'studentMigrantEducationProgramAssociations' THEN 'migrant_education'
                 WHEN 'studentCTEProgramAssociations' THEN 'cte'
                 WHEN 'studentSchoolFoodServiceProgramAssociations' THEN 'food_service'
                 ELSE 'general' END AS program_type,
       json_extract_string(v, '$.studentReference.studentUniqueId') AS student_unique_id,
       json_extract_string(v, '$.programReference.programName') AS program_name,
       try_cast(json_extract_string(v, '$.beginDate') AS DATE) AS begin_date,
       try_cast(json_extract_string(v, '$.endDate') AS DATE) AS end_date
FROM cur
