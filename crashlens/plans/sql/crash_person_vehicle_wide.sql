-- One row per current person with its current vehicle's type and current crash's borough and date.
SELECT p.unique_id, p.collision_id, p.person_type, p.person_injury, p.vehicle_id, v.vehicle_type, c.borough, c.crash_date
FROM (SELECT DISTINCT * FROM person_reports QUALIFY landed_at = max(landed_at) OVER (PARTITION BY unique_id)) p
LEFT JOIN (SELECT DISTINCT * FROM vehicle_reports QUALIFY landed_at = max(landed_at) OVER (PARTITION BY unique_id)) v
  ON v.unique_id = p.vehicle_id
LEFT JOIN (SELECT DISTINCT * FROM crash_reports QUALIFY landed_at = max(landed_at) OVER (PARTITION BY collision_id)) c
  ON c.collision_id = p.collision_id
