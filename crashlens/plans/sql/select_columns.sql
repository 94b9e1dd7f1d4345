-- The raw crash columns the loader uses.
SELECT collision_id, crash_date, crash_time, borough, number_of_persons_injured, number_of_persons_killed, vehicle_type_code_1, contributing_factor_vehicle_1, vehicle_type_code_2, contributing_factor_vehicle_2, vehicle_type_code_3, contributing_factor_vehicle_3, vehicle_type_code_4, contributing_factor_vehicle_4, latitude, longitude, on_street_name, cross_street_name FROM crash_reports
