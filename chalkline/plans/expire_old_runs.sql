-- Run-log rows started within 90 days before 2025-07-01.
SELECT * FROM run_log WHERE started_at >= TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 90 DAY
