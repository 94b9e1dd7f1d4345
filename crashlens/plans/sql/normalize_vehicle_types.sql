-- Normalized vehicle types with their raw spellings and rows.
SELECT n.norm AS vehicle_type_norm, count(DISTINCT v.vehicle_type) AS variants, count(*) AS rows
FROM vehicle_reports v JOIN norm_names n ON n.raw_name = v.vehicle_type
WHERE n.norm IS NOT NULL GROUP BY 1
