-- Records whose latest pulled version is not newer than a tombstone for them.
WITH docs AS (
    SELECT * FROM attendance_records UNION ALL SELECT * FROM student_records UNION ALL SELECT * FROM outcome_records
),
valid AS (
    SELECT *, json_extract_string(v, '$.id') AS rid FROM docs
    WHERE v IS NOT NULL AND (CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END)
      AND ltrim(v) LIKE '{%' AND rtrim(v) LIKE '%}'
),
latest AS (
    SELECT tenant_code, api_year, name, rid, max(pull_timestamp) AS pulled FROM valid WHERE rid IS NOT NULL GROUP BY ALL
),
tomb AS (
    SELECT tenant_code, api_year, name, json_extract_string(v, '$.id') AS rid, max(pull_timestamp) AS deleted_at
    FROM delete_records WHERE v IS NOT NULL AND json_valid(v) GROUP BY ALL
)
SELECT l.tenant_code, l.api_year, l.name, l.rid AS record_id, t.deleted_at
FROM latest l JOIN tomb t USING (tenant_code, api_year, name, rid)
WHERE t.deleted_at >= l.pulled
