-- Every raw crash time with its parsed HH:mm:ss.
SELECT r.collision_id, r.crash_time, u.crash_time AS parsed FROM crash_reports r POSITIONAL JOIN crashes_unfiltered u
