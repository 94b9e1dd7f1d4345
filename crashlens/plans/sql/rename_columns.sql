-- Raw crash columns under their typed names.
SELECT collision_id AS collision_id, crash_date AS crash_date, crash_time AS crash_time, borough AS borough, number_of_persons_injured AS injured, number_of_persons_killed AS killed, vehicle_type_code_1 AS vhc_1_code, contributing_factor_vehicle_1 AS contr_f_vhc_1, vehicle_type_code_2 AS vhc_2_code, contributing_factor_vehicle_2 AS contr_f_vhc_2, vehicle_type_code_3 AS vhc_3_code, contributing_factor_vehicle_3 AS contr_f_vhc_3, vehicle_type_code_4 AS vhc_4_code, contributing_factor_vehicle_4 AS contr_f_vhc_4, latitude AS latitude, longitude AS longitude, on_street_name AS on_street_name, cross_street_name AS cross_street_name FROM crash_reports
