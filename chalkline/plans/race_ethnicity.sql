-- One race-ethnicity label per student from the last pulled organization association.

WITH valid AS (
    SELECT *, json_extract_string(v, '$.id') AS rid FROM student_records
    WHERE name = 'studentEducationOrganizationAssociations' AND v IS NOT NULL AND (CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END)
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
), one AS (
    SELECT * FROM cur
    WHERE json_extract_string(v, '$.studentReference.studentUniqueId') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tenant_code, api_year, json_extract_string(v, '$.studentReference.studentUniqueId')
                               ORDER BY pull_timestamp DESC, rid DESC) = 1
),
r AS (
    SELECT tenant_code, api_year, json_extract_string(v, '$.studentReference.studentUniqueId') AS student_unique_id,
           list_sort(list_distinct(list_transform(coalesce(json_extract_string(v, '$.races[*].raceDescriptor'), []),
                                                  lambda x: regexp_extract(x, '[^#]*$')))) AS races,
           try_cast(json_extract_string(v, '$.hispanicLatinoEthnicity') AS BOOLEAN) AS is_hispanic
    FROM one
)
SELECT *, CASE WHEN is_hispanic THEN 'Latinx' WHEN len(races) >= 2 THEN 'Multiple'
               WHEN len(races) = 1 THEN races[1] ELSE 'Unknown' END AS race_ethnicity
FROM r
