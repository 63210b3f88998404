-- Current record of every resource with its number of landed versions.
WITH docs AS (
    SELECT * FROM edorg_records UNION ALL SELECT * FROM student_records
    UNION ALL SELECT * FROM attendance_records UNION ALL SELECT * FROM outcome_records
),
valid AS (
    SELECT *, json_extract_string(v, '$.id') AS rid FROM docs
    WHERE v IS NOT NULL AND (CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END)
      AND ltrim(v) LIKE '{%' AND rtrim(v) LIKE '%}'
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY tenant_code, api_year, name, rid
                                 ORDER BY pull_timestamp DESC, filename DESC, file_row_number DESC) AS rn,
           count(DISTINCT (filename, file_row_number)) OVER (PARTITION BY tenant_code, api_year, name, rid) AS versions
    FROM valid WHERE rid IS NOT NULL
),
tomb AS (
    SELECT tenant_code, api_year, name, json_extract_string(v, '$.id') AS rid, max(pull_timestamp) AS deleted_at
    FROM delete_records WHERE v IS NOT NULL AND json_valid(v) GROUP BY ALL
)
SELECT r.tenant_code, r.api_year, r.name, r.rid AS record_id, r.pull_timestamp, r.versions
FROM ranked r LEFT JOIN tomb t USING (tenant_code, api_year, name, rid)
WHERE r.rn = 1 AND (t.deleted_at IS NULL OR t.deleted_at < r.pull_timestamp)
