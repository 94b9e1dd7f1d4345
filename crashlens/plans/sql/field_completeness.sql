-- Share of missing values (NULL, blank or a missing-value token) per raw column.
SELECT 'crash_reports' AS table_name, 'collision_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE collision_id IS NULL) AS missing, count(*) FILTER (WHERE collision_id IS NULL) / count(*) AS missing_share FROM crash_reports
UNION ALL
SELECT 'crash_reports' AS table_name, 'crash_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE crash_date IS NULL OR trim(crash_date) = '' OR crash_date IN (SELECT token FROM tokens)) AS missing, count(*) FILTER (WHERE crash_date IS NULL OR trim(crash_date) = '' OR crash_date IN (SELECT token FROM tokens)) / count(*) AS missing_share FROM crash_reports
UNION ALL
SELECT 'crash_reports' AS table_name, 'crash_time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE crash_time IS NULL OR trim(crash_time) = '' OR crash_time IN (SELECT token FROM tokens)) AS missing, count(*) FILTER (WHERE crash_time IS NULL OR trim(crash_time) = '' OR crash_time IN (SELECT token FROM tokens)) / count(*) AS missing_share FROM crash_reports
UNION ALL
SELECT 'crash_reports' AS table_name, 'borough' AS column_name, count(*) AS rows, count(*) FILTER (WHERE borough IS NULL OR trim(borough) = '' OR borough IN (SELECT token FROM tokens)) AS missing, count(*) FILTER (WHERE borough IS NULL OR trim(borough) = '' OR borough IN (SELECT token FROM tokens)) / count(*) AS missing_share FROM crash_reports
UNION ALL
SELECT 'crash_reports' AS table_name, 'zip_code' AS column_name, count(*) AS rows, count(*) FILTER (WHERE zip_code IS NULL OR trim(zip_code) = '' OR zip_code IN (SELECT token FROM tokens)) AS missing, count(*) FILTER (WHERE zip_code IS NULL OR trim(zip_code) = '' OR zip_code IN (SELECT token FROM tokens)) / count(*) AS missing_share FROM crash_reports
UNION ALL
SELECT 'crash_reports' AS table_name, 'latitude' AS column_name, count(*) AS rows, count(*) FILTER (WHERE latitude IS NULL OR trim(latitude) = '' OR latitude IN (SELECT token FROM tokens)) AS missing, count(*) FILTER (WHERE latitude IS NULL OR trim(latitude) = '' OR latitude IN (SELECT token FROM tokens)) / count(*) AS missing_share FROM crash_reports
UNION ALL
SELECT 'crash_reports' AS table_name, 'longitude' AS column_name, count(*) AS rows, count(*) FILTER (WHERE longitude IS NULL OR trim(longitude) = '' OR longitude IN (SELECT token FROM tokens)) AS missing, count(*) FILTER (WHERE longitude IS NULL OR trim(longitude) = '' OR longitude IN (SELECT token FROM tokens)) / count(*) AS missing_share FROM crash_reports
UNION ALL
SELECT 'crash_reports' AS table_name, 'on_street_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE on_street_name IS NULL OR trim(on_street_name) = '' OR on_street_name IN (SELECT token FROM tokens)) AS missing, count(*) FILTER (WHERE on_street_name IS NULL OR trim(on_street_name) = '' OR on_street_name IN (SELECT token FROM tokens)) / count(*) AS missing_share FROM crash_reports
UNION ALL
SELECT 'crash_reports' AS table_name, 'cross_street_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE cross_street_name IS NULL OR trim(cross_street_name) = '' OR cross_street_name IN (SELECT token FROM tokens)) AS missing, count(*) FILTER (WHERE cross_street_name IS NULL OR trim(cross_street_name) = '' OR cross_street_name IN (SELECT token FROM tokens)) / count(*) AS missing_share FROM crash_reports
UNION ALL
SELECT 'crash_reports' AS table_name, 'off_street_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE off_street_name IS NULL OR trim(off_street_name) = '' OR off_street_name IN (SELECT token FROM tokens)) AS missing, count(*) FILTER (WHERE off_street_name IS NULL OR trim(off_street_name) = '' OR off_street_name IN (SELECT token FROM tokens)) / count(*) AS missing_share FROM crash_reports
UNION ALL
SELECT 'crash_reports' AS table_name, 'number_of_persons_injured' AS column_name, count(*) AS rows, count(*) FILTER (WHERE number_of_persons_injured IS NULL OR trim(number_of_persons_injured) = '' OR number_of_persons_injured IN (SELECT token FROM tokens)) AS missing, count(*) FILTER (WHERE number_of_persons_injured IS NULL OR trim(number_of_persons_injured) = '' OR number_of_persons_injured IN (SELECT token FROM tokens)) / count(*) AS missing_share FROM crash_reports
UNION ALL
SELECT 'crash_reports' AS table_name, 'number_of_persons_killed' AS column_name, count(*) AS rows, count(*) FILTER (WHERE number_of_persons_killed IS NULL OR trim(number_of_persons_killed) = '' OR number_of_persons_killed IN (SELECT token FROM tokens)) AS missing, count(*) FILTER (WHERE number_of_persons_killed IS NULL OR trim(number_of_persons_killed) = '' OR number_of_persons_killed IN (SELECT token FROM tokens)) / count(*) AS missing_share FROM crash_reports
UNION ALL
SELECT 'crash_reports' AS table_name, 'contributing_factor_vehicle_1' AS column_name, count(*) AS rows, count(*) FILTER (WHERE contributing_factor_vehicle_1 IS NULL OR trim(contributing_factor_vehicle_1) = '' OR contributing_factor_vehicle_1 IN (SELECT token FROM tokens)) AS missing, count(*) FILTER (WHERE contributing_factor_vehicle_1 IS NULL OR trim(contributing_factor_vehicle_1) = '' OR contributing_factor_vehicle_1 IN (SELECT token FROM tokens)) / count(*) AS missing_share FROM crash_reports
UNION ALL
SELECT 'crash_reports' AS table_name, 'contributing_factor_vehicle_2' AS column_name, count(*) AS rows, count(*) FILTER (WHERE contributing_factor_vehicle_2 IS NULL OR trim(contributing_factor_vehicle_2) = '' OR contributing_factor_vehicle_2 IN (SELECT token FROM tokens)) AS missing, count(*) FILTER (WHERE contributing_factor_vehicle_2 IS NULL OR trim(contributing_factor_vehicle_2) = '' OR contributing_factor_vehicle_2 IN (SELECT token FROM tokens)) / count(*) AS missing_share FROM crash_reports
UNION ALL
SELECT 'crash_reports' AS table_name, 'contributing_factor_vehicle_3' AS column_name, count(*) AS rows, count(*) FILTER (WHERE contributing_factor_vehicle_3 IS NULL OR trim(contributing_factor_vehicle_3) = '' OR contributing_factor_vehicle_3 IN (SELECT token FROM tokens)) AS missing, count(*) FILTER (WHERE contributing_factor_vehicle_3 IS NULL OR trim(contributing_factor_vehicle_3) = '' OR contributing_factor_vehicle_3 IN (SELECT token FROM tokens)) / count(*) AS missing_share FROM crash_reports
UNION ALL
SELECT 'crash_reports' AS table_name, 'contributing_factor_vehicle_4' AS column_name, count(*) AS rows, count(*) FILTER (WHERE contributing_factor_vehicle_4 IS NULL OR trim(contributing_factor_vehicle_4) = '' OR contributing_factor_vehicle_4 IN (SELECT token FROM tokens)) AS missing, count(*) FILTER (WHERE contributing_factor_vehicle_4 IS NULL OR trim(contributing_factor_vehicle_4) = '' OR contributing_factor_vehicle_4 IN (SELECT token FROM tokens)) / count(*) AS missing_share FROM crash_reports
UNION ALL
SELECT 'crash_reports' AS table_name, 'vehicle_type_code_1' AS column_name, count(*) AS rows, count(*) FILTER (WHERE vehicle_type_code_1 IS NULL OR trim(vehicle_type_code_1) = '' OR vehicle_type_code_1 IN (SELECT token FROM tokens)) AS missing, count(*) FILTER (WHERE vehicle_type_code_1 IS NULL OR trim(vehicle_type_code_1) = '' OR vehicle_type_code_1 IN (SELECT token FROM tokens)) / count(*) AS missing_share FROM crash_reports
UNION ALL
SELECT 'crash_reports' AS table_name, 'vehicle_type_code_2' AS column_name, count(*) AS rows, count(*) FILTER (WHERE vehicle_type_code_2 IS NULL OR trim(vehicle_type_code_2) = '' OR vehicle_type_code_2 IN (SELECT token FROM tokens)) AS missing, count(*) FILTER (WHERE vehicle_type_code_2 IS NULL OR trim(vehicle_type_code_2) = '' OR vehicle_type_code_2 IN (SELECT token FROM tokens)) / count(*) AS missing_share FROM crash_reports
UNION ALL
SELECT 'crash_reports' AS table_name, 'vehicle_type_code_3' AS column_name, count(*) AS rows, count(*) FILTER (WHERE vehicle_type_code_3 IS NULL OR trim(vehicle_type_code_3) = '' OR vehicle_type_code_3 IN (SELECT token FROM tokens)) AS missing, count(*) FILTER (WHERE vehicle_type_code_3 IS NULL OR trim(vehicle_type_code_3) = '' OR vehicle_type_code_3 IN (SELECT token FROM tokens)) / count(*) AS missing_share FROM crash_reports
UNION ALL
SELECT 'crash_reports' AS table_name, 'vehicle_type_code_4' AS column_name, count(*) AS rows, count(*) FILTER (WHERE vehicle_type_code_4 IS NULL OR trim(vehicle_type_code_4) = '' OR vehicle_type_code_4 IN (SELECT token FROM tokens)) AS missing, count(*) FILTER (WHERE vehicle_type_code_4 IS NULL OR trim(vehicle_type_code_4) = '' OR vehicle_type_code_4 IN (SELECT token FROM tokens)) / count(*) AS missing_share FROM crash_reports
UNION ALL
SELECT 'crash_reports' AS table_name, 'landed_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE landed_at IS NULL) AS missing, count(*) FILTER (WHERE landed_at IS NULL) / count(*) AS missing_share FROM crash_reports
UNION ALL
SELECT 'vehicle_reports' AS table_name, 'unique_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE unique_id IS NULL) AS missing, count(*) FILTER (WHERE unique_id IS NULL) / count(*) AS missing_share FROM vehicle_reports
UNION ALL
SELECT 'vehicle_reports' AS table_name, 'collision_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE collision_id IS NULL) AS missing, count(*) FILTER (WHERE collision_id IS NULL) / count(*) AS missing_share FROM vehicle_reports
UNION ALL
SELECT 'vehicle_reports' AS table_name, 'crash_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE crash_date IS NULL OR trim(crash_date) = '' OR crash_date IN (SELECT token FROM tokens)) AS missing, count(*) FILTER (WHERE crash_date IS NULL OR trim(crash_date) = '' OR crash_date IN (SELECT token FROM tokens)) / count(*) AS missing_share FROM vehicle_reports
UNION ALL
SELECT 'vehicle_reports' AS table_name, 'crash_time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE crash_time IS NULL OR trim(crash_time) = '' OR crash_time IN (SELECT token FROM tokens)) AS missing, count(*) FILTER (WHERE crash_time IS NULL OR trim(crash_time) = '' OR crash_time IN (SELECT token FROM tokens)) / count(*) AS missing_share FROM vehicle_reports
UNION ALL
SELECT 'vehicle_reports' AS table_name, 'state_registration' AS column_name, count(*) AS rows, count(*) FILTER (WHERE state_registration IS NULL OR trim(state_registration) = '' OR state_registration IN (SELECT token FROM tokens)) AS missing, count(*) FILTER (WHERE state_registration IS NULL OR trim(state_registration) = '' OR state_registration IN (SELECT token FROM tokens)) / count(*) AS missing_share FROM vehicle_reports
UNION ALL
SELECT 'vehicle_reports' AS table_name, 'vehicle_type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE vehicle_type IS NULL OR trim(vehicle_type) = '' OR vehicle_type IN (SELECT token FROM tokens)) AS missing, count(*) FILTER (WHERE vehicle_type IS NULL OR trim(vehicle_type) = '' OR vehicle_type IN (SELECT token FROM tokens)) / count(*) AS missing_share FROM vehicle_reports
UNION ALL
SELECT 'vehicle_reports' AS table_name, 'vehicle_year' AS column_name, count(*) AS rows, count(*) FILTER (WHERE vehicle_year IS NULL OR trim(vehicle_year) = '' OR vehicle_year IN (SELECT token FROM tokens)) AS missing, count(*) FILTER (WHERE vehicle_year IS NULL OR trim(vehicle_year) = '' OR vehicle_year IN (SELECT token FROM tokens)) / count(*) AS missing_share FROM vehicle_reports
UNION ALL
SELECT 'vehicle_reports' AS table_name, 'vehicle_occupants' AS column_name, count(*) AS rows, count(*) FILTER (WHERE vehicle_occupants IS NULL OR trim(vehicle_occupants) = '' OR vehicle_occupants IN (SELECT token FROM tokens)) AS missing, count(*) FILTER (WHERE vehicle_occupants IS NULL OR trim(vehicle_occupants) = '' OR vehicle_occupants IN (SELECT token FROM tokens)) / count(*) AS missing_share FROM vehicle_reports
UNION ALL
SELECT 'vehicle_reports' AS table_name, 'driver_sex' AS column_name, count(*) AS rows, count(*) FILTER (WHERE driver_sex IS NULL OR trim(driver_sex) = '' OR driver_sex IN (SELECT token FROM tokens)) AS missing, count(*) FILTER (WHERE driver_sex IS NULL OR trim(driver_sex) = '' OR driver_sex IN (SELECT token FROM tokens)) / count(*) AS missing_share FROM vehicle_reports
UNION ALL
SELECT 'vehicle_reports' AS table_name, 'driver_license_status' AS column_name, count(*) AS rows, count(*) FILTER (WHERE driver_license_status IS NULL OR trim(driver_license_status) = '' OR driver_license_status IN (SELECT token FROM tokens)) AS missing, count(*) FILTER (WHERE driver_license_status IS NULL OR trim(driver_license_status) = '' OR driver_license_status IN (SELECT token FROM tokens)) / count(*) AS missing_share FROM vehicle_reports
UNION ALL
SELECT 'vehicle_reports' AS table_name, 'vehicle_damage' AS column_name, count(*) AS rows, count(*) FILTER (WHERE vehicle_damage IS NULL OR trim(vehicle_damage) = '' OR vehicle_damage IN (SELECT token FROM tokens)) AS missing, count(*) FILTER (WHERE vehicle_damage IS NULL OR trim(vehicle_damage) = '' OR vehicle_damage IN (SELECT token FROM tokens)) / count(*) AS missing_share FROM vehicle_reports
UNION ALL
SELECT 'vehicle_reports' AS table_name, 'contributing_factor_1' AS column_name, count(*) AS rows, count(*) FILTER (WHERE contributing_factor_1 IS NULL OR trim(contributing_factor_1) = '' OR contributing_factor_1 IN (SELECT token FROM tokens)) AS missing, count(*) FILTER (WHERE contributing_factor_1 IS NULL OR trim(contributing_factor_1) = '' OR contributing_factor_1 IN (SELECT token FROM tokens)) / count(*) AS missing_share FROM vehicle_reports
UNION ALL
SELECT 'vehicle_reports' AS table_name, 'landed_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE landed_at IS NULL) AS missing, count(*) FILTER (WHERE landed_at IS NULL) / count(*) AS missing_share FROM vehicle_reports
UNION ALL
SELECT 'person_reports' AS table_name, 'unique_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE unique_id IS NULL) AS missing, count(*) FILTER (WHERE unique_id IS NULL) / count(*) AS missing_share FROM person_reports
UNION ALL
SELECT 'person_reports' AS table_name, 'collision_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE collision_id IS NULL) AS missing, count(*) FILTER (WHERE collision_id IS NULL) / count(*) AS missing_share FROM person_reports
UNION ALL
SELECT 'person_reports' AS table_name, 'crash_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE crash_date IS NULL OR trim(crash_date) = '' OR crash_date IN (SELECT token FROM tokens)) AS missing, count(*) FILTER (WHERE crash_date IS NULL OR trim(crash_date) = '' OR crash_date IN (SELECT token FROM tokens)) / count(*) AS missing_share FROM person_reports
UNION ALL
SELECT 'person_reports' AS table_name, 'crash_time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE crash_time IS NULL OR trim(crash_time) = '' OR crash_time IN (SELECT token FROM tokens)) AS missing, count(*) FILTER (WHERE crash_time IS NULL OR trim(crash_time) = '' OR crash_time IN (SELECT token FROM tokens)) / count(*) AS missing_share FROM person_reports
UNION ALL
SELECT 'person_reports' AS table_name, 'vehicle_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE vehicle_id IS NULL) AS missing, count(*) FILTER (WHERE vehicle_id IS NULL) / count(*) AS missing_share FROM person_reports
UNION ALL
SELECT 'person_reports' AS table_name, 'person_type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE person_type IS NULL OR trim(person_type) = '' OR person_type IN (SELECT token FROM tokens)) AS missing, count(*) FILTER (WHERE person_type IS NULL OR trim(person_type) = '' OR person_type IN (SELECT token FROM tokens)) / count(*) AS missing_share FROM person_reports
UNION ALL
SELECT 'person_reports' AS table_name, 'person_injury' AS column_name, count(*) AS rows, count(*) FILTER (WHERE person_injury IS NULL OR trim(person_injury) = '' OR person_injury IN (SELECT token FROM tokens)) AS missing, count(*) FILTER (WHERE person_injury IS NULL OR trim(person_injury) = '' OR person_injury IN (SELECT token FROM tokens)) / count(*) AS missing_share FROM person_reports
UNION ALL
SELECT 'person_reports' AS table_name, 'person_age' AS column_name, count(*) AS rows, count(*) FILTER (WHERE person_age IS NULL OR trim(person_age) = '' OR person_age IN (SELECT token FROM tokens)) AS missing, count(*) FILTER (WHERE person_age IS NULL OR trim(person_age) = '' OR person_age IN (SELECT token FROM tokens)) / count(*) AS missing_share FROM person_reports
UNION ALL
SELECT 'person_reports' AS table_name, 'ejection' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ejection IS NULL OR trim(ejection) = '' OR ejection IN (SELECT token FROM tokens)) AS missing, count(*) FILTER (WHERE ejection IS NULL OR trim(ejection) = '' OR ejection IN (SELECT token FROM tokens)) / count(*) AS missing_share FROM person_reports
UNION ALL
SELECT 'person_reports' AS table_name, 'emotional_status' AS column_name, count(*) AS rows, count(*) FILTER (WHERE emotional_status IS NULL OR trim(emotional_status) = '' OR emotional_status IN (SELECT token FROM tokens)) AS missing, count(*) FILTER (WHERE emotional_status IS NULL OR trim(emotional_status) = '' OR emotional_status IN (SELECT token FROM tokens)) / count(*) AS missing_share FROM person_reports
UNION ALL
SELECT 'person_reports' AS table_name, 'bodily_injury' AS column_name, count(*) AS rows, count(*) FILTER (WHERE bodily_injury IS NULL OR trim(bodily_injury) = '' OR bodily_injury IN (SELECT token FROM tokens)) AS missing, count(*) FILTER (WHERE bodily_injury IS NULL OR trim(bodily_injury) = '' OR bodily_injury IN (SELECT token FROM tokens)) / count(*) AS missing_share FROM person_reports
UNION ALL
SELECT 'person_reports' AS table_name, 'position_in_vehicle' AS column_name, count(*) AS rows, count(*) FILTER (WHERE position_in_vehicle IS NULL OR trim(position_in_vehicle) = '' OR position_in_vehicle IN (SELECT token FROM tokens)) AS missing, count(*) FILTER (WHERE position_in_vehicle IS NULL OR trim(position_in_vehicle) = '' OR position_in_vehicle IN (SELECT token FROM tokens)) / count(*) AS missing_share FROM person_reports
UNION ALL
SELECT 'person_reports' AS table_name, 'safety_equipment' AS column_name, count(*) AS rows, count(*) FILTER (WHERE safety_equipment IS NULL OR trim(safety_equipment) = '' OR safety_equipment IN (SELECT token FROM tokens)) AS missing, count(*) FILTER (WHERE safety_equipment IS NULL OR trim(safety_equipment) = '' OR safety_equipment IN (SELECT token FROM tokens)) / count(*) AS missing_share FROM person_reports
UNION ALL
SELECT 'person_reports' AS table_name, 'contributing_factor_1' AS column_name, count(*) AS rows, count(*) FILTER (WHERE contributing_factor_1 IS NULL OR trim(contributing_factor_1) = '' OR contributing_factor_1 IN (SELECT token FROM tokens)) AS missing, count(*) FILTER (WHERE contributing_factor_1 IS NULL OR trim(contributing_factor_1) = '' OR contributing_factor_1 IN (SELECT token FROM tokens)) / count(*) AS missing_share FROM person_reports
UNION ALL
SELECT 'person_reports' AS table_name, 'person_sex' AS column_name, count(*) AS rows, count(*) FILTER (WHERE person_sex IS NULL OR trim(person_sex) = '' OR person_sex IN (SELECT token FROM tokens)) AS missing, count(*) FILTER (WHERE person_sex IS NULL OR trim(person_sex) = '' OR person_sex IN (SELECT token FROM tokens)) / count(*) AS missing_share FROM person_reports
UNION ALL
SELECT 'person_reports' AS table_name, 'landed_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE landed_at IS NULL) AS missing, count(*) FILTER (WHERE landed_at IS NULL) / count(*) AS missing_share FROM person_reports
