-- Hour label of every crash.
SELECT collision_id, coalesce(substr(crash_time, 1, 2), '') || ':00 - ' || coalesce(substr(crash_time, 1, 2), '') || ':59' AS time_interval FROM crashes
