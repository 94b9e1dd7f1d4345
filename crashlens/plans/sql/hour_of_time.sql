-- Hour of every typed crash time.
SELECT collision_id, CAST(substr(crash_time, 1, 2) AS INTEGER) AS hour FROM crashes
