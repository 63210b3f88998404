-- Final letter grade counts per tenant and year with their display order.

WITH valid AS (
    SELECT *, json_extract_string(v, '$.id') AS rid FROM outcome_records
    WHERE name = 'grades' AND v IS NOT NULL AND (CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END)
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
), rules(letter_key, points, exclude_from_gpa, is_dorf, grade_sort_index) AS (
    VALUES ('a+', 4, false, false, 1), ('a', 4, false, false, 2), ('a-', 3.7, false, false, 3),
           ('b+', 3.3, false, false, 4), ('b', 3, false, false, 5), ('b-', 2.7, false, false, 6),
           ('c+', 2.3, false, false, 7), ('c', 2, false, false, 8), ('c-', 1.7, false, false, 9),
           ('d+', 1.3, false, true, 10), ('d', 1, false, true, 11), ('d-', 0.7, false, true, 12),
           ('f+', 0, false, true, 13), ('f', 0, false, true, 14), ('f-', 0, false, true, 15),
           ('cr', 0, true, false, 16), ('i', 0, false, true, 17), ('nc', NULL, true, true, 18),
           ('p', NULL, true, false, 19)
),
g AS (
    SELECT tenant_code, api_year, lower(trim(json_extract_string(v, '$.letterGradeEarned'))) AS letter_key
    FROM cur WHERE regexp_extract(json_extract_string(v, '$.gradeTypeDescriptor'), '[^#]*$') = 'Final'
)
SELECT tenant_code, api_year, letter_key, min(r.grade_sort_index) AS grade_sort_index, count(*) AS grades
FROM g LEFT JOIN rules r USING (letter_key) GROUP BY ALL
