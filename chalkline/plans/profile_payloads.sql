-- Top-level fields and their JSON types per resource and data model version.
WITH r AS (
    SELECT name, data_model_version, v FROM edorg_records UNION ALL SELECT name, data_model_version, v FROM student_records
    UNION ALL SELECT name, data_model_version, v FROM attendance_records UNION ALL SELECT name, data_model_version, v FROM outcome_records
),
valid AS (
    SELECT * FROM r WHERE v IS NOT NULL AND (CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END)
      AND ltrim(v) LIKE '{%' AND rtrim(v) LIKE '%}'
),
totals AS (SELECT name, data_model_version, count(*) AS total FROM valid GROUP BY ALL),
fields AS (
    SELECT name, data_model_version, k.field,
           json_type(v, '$."' || k.field || '"') AS t
    FROM valid, LATERAL (SELECT unnest(json_keys(v)) AS field) k
),
typed AS (
    SELECT name, data_model_version, field,
           CASE t WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
                  WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
    FROM fields
)
SELECT t.name, t.data_model_version, field, json_type, count(*) AS documents, count(*) / any_value(total) AS share
FROM typed t JOIN totals USING (name, data_model_version)
GROUP BY t.name, t.data_model_version, field, json_type
