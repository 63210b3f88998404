-- Target table of each resource or code-list name found in the landed data.
WITH n AS (
    SELECT name FROM edorg_records UNION ALL SELECT name FROM student_records
    UNION ALL SELECT name FROM attendance_records UNION ALL SELECT name FROM outcome_records
    UNION ALL SELECT name FROM descriptor_records
)
SELECT name, name LIKE '%Descriptor%' AS is_descriptor,
       CASE WHEN name LIKE '%Descriptor%' THEN '_descriptors'
            ELSE lower(regexp_replace(regexp_replace(name, '([A-Z]+)([A-Z][a-z])', '\1_\2', 'g'),
                                      '([a-z0-9])([A-Z])', '\1_\2', 'g')) END AS table_name,
       count(*) AS rows
FROM n GROUP BY name
