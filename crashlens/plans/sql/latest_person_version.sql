-- The latest landed raw row of every person record.
SELECT DISTINCT unique_id, collision_id, crash_date, crash_time, vehicle_id, person_type, person_injury, person_age, ejection, emotional_status, bodily_injury, position_in_vehicle, safety_equipment, contributing_factor_1, person_sex, landed_at FROM person_reports
QUALIFY landed_at = max(landed_at) OVER (PARTITION BY unique_id)
