-- Persons, injured and killed per normalized type of the current vehicle they were in.
SELECT n.norm AS vehicle_type_norm, count(*) AS persons, count(*) FILTER (WHERE p.person_injury = 'Injured') AS injured,
       count(*) FILTER (WHERE p.person_injury = 'Killed') AS killed
FROM (SELECT DISTINCT * FROM person_reports QUALIFY landed_at = max(landed_at) OVER (PARTITION BY unique_id)) p
JOIN (SELECT DISTINCT * FROM vehicle_reports QUALIFY landed_at = max(landed_at) OVER (PARTITION BY unique_id)) v ON v.unique_id = p.vehicle_id
LEFT JOIN norm_names n ON n.raw_name = v.vehicle_type
GROUP BY 1
