-- Rows and rows with a value per feed and required raw column.
SELECT 'crash_reports' AS table_name, 'collision_id' AS column_name, count(*) AS rows, count(collision_id) AS with_value FROM crash_reports
UNION ALL
SELECT 'crash_reports' AS table_name, 'crash_date' AS column_name, count(*) AS rows, count(crash_date) AS with_value FROM crash_reports
UNION ALL
SELECT 'crash_reports' AS table_name, 'crash_time' AS column_name, count(*) AS rows, count(crash_time) AS with_value FROM crash_reports
UNION ALL
SELECT 'crash_reports' AS table_name, 'borough' AS column_name, count(*) AS rows, count(borough) AS with_value FROM crash_reports
UNION ALL
SELECT 'crash_reports' AS table_name, 'number_of_persons_injured' AS column_name, count(*) AS rows, count(number_of_persons_injured) AS with_value FROM crash_reports
UNION ALL
SELECT 'crash_reports' AS table_name, 'number_of_persons_killed' AS column_name, count(*) AS rows, count(number_of_persons_killed) AS with_value FROM crash_reports
UNION ALL
SELECT 'crash_reports' AS table_name, 'vehicle_type_code_1' AS column_name, count(*) AS rows, count(vehicle_type_code_1) AS with_value FROM crash_reports
UNION ALL
SELECT 'crash_reports' AS table_name, 'contributing_factor_vehicle_1' AS column_name, count(*) AS rows, count(contributing_factor_vehicle_1) AS with_value FROM crash_reports
UNION ALL
SELECT 'crash_reports' AS table_name, 'vehicle_type_code_2' AS column_name, count(*) AS rows, count(vehicle_type_code_2) AS with_value FROM crash_reports
UNION ALL
SELECT 'crash_reports' AS table_name, 'contributing_factor_vehicle_2' AS column_name, count(*) AS rows, count(contributing_factor_vehicle_2) AS with_value FROM crash_reports
UNION ALL
SELECT 'crash_reports' AS table_name, 'vehicle_type_code_3' AS column_name, count(*) AS rows, count(vehicle_type_code_3) AS with_value FROM crash_reports
UNION ALL
SELECT 'crash_reports' AS table_name, 'contributing_factor_vehicle_3' AS column_name, count(*) AS rows, count(contributing_factor_vehicle_3) AS with_value FROM crash_reports
UNION ALL
SELECT 'crash_reports' AS table_name, 'vehicle_type_code_4' AS column_name, count(*) AS rows, count(vehicle_type_code_4) AS with_value FROM crash_reports
UNION ALL
SELECT 'crash_reports' AS table_name, 'contributing_factor_vehicle_4' AS column_name, count(*) AS rows, count(contributing_factor_vehicle_4) AS with_value FROM crash_reports
UNION ALL
SELECT 'crash_reports' AS table_name, 'latitude' AS column_name, count(*) AS rows, count(latitude) AS with_value FROM crash_reports
UNION ALL
SELECT 'crash_reports' AS table_name, 'longitude' AS column_name, count(*) AS rows, count(longitude) AS with_value FROM crash_reports
UNION ALL
SELECT 'crash_reports' AS table_name, 'on_street_name' AS column_name, count(*) AS rows, count(on_street_name) AS with_value FROM crash_reports
UNION ALL
SELECT 'crash_reports' AS table_name, 'cross_street_name' AS column_name, count(*) AS rows, count(cross_street_name) AS with_value FROM crash_reports
UNION ALL
SELECT 'vehicle_reports' AS table_name, 'unique_id' AS column_name, count(*) AS rows, count(unique_id) AS with_value FROM vehicle_reports
UNION ALL
SELECT 'vehicle_reports' AS table_name, 'collision_id' AS column_name, count(*) AS rows, count(collision_id) AS with_value FROM vehicle_reports
UNION ALL
SELECT 'vehicle_reports' AS table_name, 'crash_date' AS column_name, count(*) AS rows, count(crash_date) AS with_value FROM vehicle_reports
UNION ALL
SELECT 'vehicle_reports' AS table_name, 'crash_time' AS column_name, count(*) AS rows, count(crash_time) AS with_value FROM vehicle_reports
UNION ALL
SELECT 'vehicle_reports' AS table_name, 'vehicle_type' AS column_name, count(*) AS rows, count(vehicle_type) AS with_value FROM vehicle_reports
UNION ALL
SELECT 'vehicle_reports' AS table_name, 'vehicle_damage' AS column_name, count(*) AS rows, count(vehicle_damage) AS with_value FROM vehicle_reports
UNION ALL
SELECT 'vehicle_reports' AS table_name, 'driver_sex' AS column_name, count(*) AS rows, count(driver_sex) AS with_value FROM vehicle_reports
UNION ALL
SELECT 'vehicle_reports' AS table_name, 'driver_license_status' AS column_name, count(*) AS rows, count(driver_license_status) AS with_value FROM vehicle_reports
UNION ALL
SELECT 'vehicle_reports' AS table_name, 'vehicle_year' AS column_name, count(*) AS rows, count(vehicle_year) AS with_value FROM vehicle_reports
UNION ALL
SELECT 'vehicle_reports' AS table_name, 'vehicle_occupants' AS column_name, count(*) AS rows, count(vehicle_occupants) AS with_value FROM vehicle_reports
UNION ALL
SELECT 'vehicle_reports' AS table_name, 'state_registration' AS column_name, count(*) AS rows, count(state_registration) AS with_value FROM vehicle_reports
UNION ALL
SELECT 'vehicle_reports' AS table_name, 'contributing_factor_1' AS column_name, count(*) AS rows, count(contributing_factor_1) AS with_value FROM vehicle_reports
UNION ALL
SELECT 'person_reports' AS table_name, 'unique_id' AS column_name, count(*) AS rows, count(unique_id) AS with_value FROM person_reports
UNION ALL
SELECT 'person_reports' AS table_name, 'collision_id' AS column_name, count(*) AS rows, count(collision_id) AS with_value FROM person_reports
UNION ALL
SELECT 'person_reports' AS table_name, 'crash_date' AS column_name, count(*) AS rows, count(crash_date) AS with_value FROM person_reports
UNION ALL
SELECT 'person_reports' AS table_name, 'crash_time' AS column_name, count(*) AS rows, count(crash_time) AS with_value FROM person_reports
UNION ALL
SELECT 'person_reports' AS table_name, 'ejection' AS column_name, count(*) AS rows, count(ejection) AS with_value FROM person_reports
UNION ALL
SELECT 'person_reports' AS table_name, 'bodily_injury' AS column_name, count(*) AS rows, count(bodily_injury) AS with_value FROM person_reports
UNION ALL
SELECT 'person_reports' AS table_name, 'person_injury' AS column_name, count(*) AS rows, count(person_injury) AS with_value FROM person_reports
UNION ALL
SELECT 'person_reports' AS table_name, 'position_in_vehicle' AS column_name, count(*) AS rows, count(position_in_vehicle) AS with_value FROM person_reports
UNION ALL
SELECT 'person_reports' AS table_name, 'safety_equipment' AS column_name, count(*) AS rows, count(safety_equipment) AS with_value FROM person_reports
UNION ALL
SELECT 'person_reports' AS table_name, 'person_type' AS column_name, count(*) AS rows, count(person_type) AS with_value FROM person_reports
UNION ALL
SELECT 'person_reports' AS table_name, 'person_age' AS column_name, count(*) AS rows, count(person_age) AS with_value FROM person_reports
UNION ALL
SELECT 'person_reports' AS table_name, 'person_sex' AS column_name, count(*) AS rows, count(person_sex) AS with_value FROM person_reports
UNION ALL
SELECT 'person_reports' AS table_name, 'emotional_status' AS column_name, count(*) AS rows, count(emotional_status) AS with_value FROM person_reports
UNION ALL
SELECT 'person_reports' AS table_name, 'contributing_factor_1' AS column_name, count(*) AS rows, count(contributing_factor_1) AS with_value FROM person_reports
