-- Landed record counts by domain and resource, with domain subtotals and a grand total.
WITH r AS (
    SELECT name FROM edorg_records UNION ALL SELECT name FROM student_records
    UNION ALL SELECT name FROM attendance_records UNION ALL SELECT name FROM outcome_records
),
d AS (SELECT DISTINCT name, domain FROM endpoint_settings WHERE kind = 'resource' AND namespace = 'ed-fi'),
j AS (SELECT r.name, d.domain FROM r LEFT JOIN d USING (name))
SELECT domain, name, 2 AS level, count(*) AS rows FROM j GROUP BY domain, name
UNION ALL SELECT domain, NULL, 1, count(*) FROM j GROUP BY domain
UNION ALL SELECT NULL, NULL, 0, count(*) FROM j
