-- Every raw crash date with its parsed date.
SELECT collision_id, crash_date, d AS parsed FROM (SELECT r.collision_id, r.crash_date, u.crash_date AS d FROM crash_reports r POSITIONAL JOIN crashes_unfiltered u)
