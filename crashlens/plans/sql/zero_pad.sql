-- Crash month as two digits.
SELECT collision_id, lpad(CAST(month(crash_date) AS VARCHAR), 2, '0') AS month FROM crashes
