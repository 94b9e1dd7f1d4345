-- Vehicle and person rows per collision number unknown to the crash feed.
SELECT 'vehicles' AS feed, collision_id, count(*) AS rows FROM vehicle_reports
WHERE collision_id NOT IN (SELECT collision_id FROM crash_reports) GROUP BY 2
UNION ALL
SELECT 'persons', collision_id, count(*) FROM person_reports
WHERE collision_id NOT IN (SELECT collision_id FROM crash_reports) GROUP BY 2
