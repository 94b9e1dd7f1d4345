-- The latest landed raw row of every crash.
SELECT DISTINCT collision_id, crash_date, crash_time, borough, zip_code, latitude, longitude, on_street_name, cross_street_name, off_street_name, number_of_persons_injured, number_of_persons_killed, contributing_factor_vehicle_1, contributing_factor_vehicle_2, contributing_factor_vehicle_3, contributing_factor_vehicle_4, vehicle_type_code_1, vehicle_type_code_2, vehicle_type_code_3, vehicle_type_code_4, landed_at FROM crash_reports
QUALIFY landed_at = max(landed_at) OVER (PARTITION BY collision_id)
