-- Person and crash rows of one collision whose arrivals lie at most 30 days apart.
SELECT p.unique_id, p.collision_id, p.person_injury, p.landed_at AS person_landed_at, c.borough, c.landed_at AS crash_landed_at
FROM person_reports p JOIN crash_reports c ON p.collision_id = c.collision_id
 AND p.landed_at BETWEEN c.landed_at - INTERVAL 30 DAYS AND c.landed_at + INTERVAL 30 DAYS
