-- Rows per raw text column equal to each missing-value token.
SELECT 'crash_reports' AS table_name, 'crash_date' AS column_name, crash_date AS token, count(*) AS rows FROM crash_reports WHERE crash_date IN (SELECT token FROM tokens) GROUP BY crash_date
UNION ALL
SELECT 'crash_reports' AS table_name, 'crash_time' AS column_name, crash_time AS token, count(*) AS rows FROM crash_reports WHERE crash_time IN (SELECT token FROM tokens) GROUP BY crash_time
UNION ALL
SELECT 'crash_reports' AS table_name, 'borough' AS column_name, borough AS token, count(*) AS rows FROM crash_reports WHERE borough IN (SELECT token FROM tokens) GROUP BY borough
UNION ALL
SELECT 'crash_reports' AS table_name, 'zip_code' AS column_name, zip_code AS token, count(*) AS rows FROM crash_reports WHERE zip_code IN (SELECT token FROM tokens) GROUP BY zip_code
UNION ALL
SELECT 'crash_reports' AS table_name, 'latitude' AS column_name, latitude AS token, count(*) AS rows FROM crash_reports WHERE latitude IN (SELECT token FROM tokens) GROUP BY latitude
UNION ALL
SELECT 'crash_reports' AS table_name, 'longitude' AS column_name, longitude AS token, count(*) AS rows FROM crash_reports WHERE longitude IN (SELECT token FROM tokens) GROUP BY longitude
UNION ALL
SELECT 'crash_reports' AS table_name, 'on_street_name' AS column_name, on_street_name AS token, count(*) AS rows FROM crash_reports WHERE on_street_name IN (SELECT token FROM tokens) GROUP BY on_street_name
UNION ALL
SELECT 'crash_reports' AS table_name, 'cross_street_name' AS column_name, cross_street_name AS token, count(*) AS rows FROM crash_reports WHERE cross_street_name IN (SELECT token FROM tokens) GROUP BY cross_street_name
UNION ALL
SELECT 'crash_reports' AS table_name, 'off_street_name' AS column_name, off_street_name AS token, count(*) AS rows FROM crash_reports WHERE off_street_name IN (SELECT token FROM tokens) GROUP BY off_street_name
UNION ALL
SELECT 'crash_reports' AS table_name, 'number_of_persons_injured' AS column_name, number_of_persons_injured AS token, count(*) AS rows FROM crash_reports WHERE number_of_persons_injured IN (SELECT token FROM tokens) GROUP BY number_of_persons_injured
UNION ALL
SELECT 'crash_reports' AS table_name, 'number_of_persons_killed' AS column_name, number_of_persons_killed AS token, count(*) AS rows FROM crash_reports WHERE number_of_persons_killed IN (SELECT token FROM tokens) GROUP BY number_of_persons_killed
UNION ALL
SELECT 'crash_reports' AS table_name, 'contributing_factor_vehicle_1' AS column_name, contributing_factor_vehicle_1 AS token, count(*) AS rows FROM crash_reports WHERE contributing_factor_vehicle_1 IN (SELECT token FROM tokens) GROUP BY contributing_factor_vehicle_1
UNION ALL
SELECT 'crash_reports' AS table_name, 'contributing_factor_vehicle_2' AS column_name, contributing_factor_vehicle_2 AS token, count(*) AS rows FROM crash_reports WHERE contributing_factor_vehicle_2 IN (SELECT token FROM tokens) GROUP BY contributing_factor_vehicle_2
UNION ALL
SELECT 'crash_reports' AS table_name, 'contributing_factor_vehicle_3' AS column_name, contributing_factor_vehicle_3 AS token, count(*) AS rows FROM crash_reports WHERE contributing_factor_vehicle_3 IN (SELECT token FROM tokens) GROUP BY contributing_factor_vehicle_3
UNION ALL
SELECT 'crash_reports' AS table_name, 'contributing_factor_vehicle_4' AS column_name, contributing_factor_vehicle_4 AS token, count(*) AS rows FROM crash_reports WHERE contributing_factor_vehicle_4 IN (SELECT token FROM tokens) GROUP BY contributing_factor_vehicle_4
UNION ALL
SELECT 'crash_reports' AS table_name, 'vehicle_type_code_1' AS column_name, vehicle_type_code_1 AS token, count(*) AS rows FROM crash_reports WHERE vehicle_type_code_1 IN (SELECT token FROM tokens) GROUP BY vehicle_type_code_1
UNION ALL
SELECT 'crash_reports' AS table_name, 'vehicle_type_code_2' AS column_name, vehicle_type_code_2 AS token, count(*) AS rows FROM crash_reports WHERE vehicle_type_code_2 IN (SELECT token FROM tokens) GROUP BY vehicle_type_code_2
UNION ALL
SELECT 'crash_reports' AS table_name, 'vehicle_type_code_3' AS column_name, vehicle_type_code_3 AS token, count(*) AS rows FROM crash_reports WHERE vehicle_type_code_3 IN (SELECT token FROM tokens) GROUP BY vehicle_type_code_3
UNION ALL
SELECT 'crash_reports' AS table_name, 'vehicle_type_code_4' AS column_name, vehicle_type_code_4 AS token, count(*) AS rows FROM crash_reports WHERE vehicle_type_code_4 IN (SELECT token FROM tokens) GROUP BY vehicle_type_code_4
UNION ALL
SELECT 'vehicle_reports' AS table_name, 'crash_date' AS column_name, crash_date AS token, count(*) AS rows FROM vehicle_reports WHERE crash_date IN (SELECT token FROM tokens) GROUP BY crash_date
UNION ALL
SELECT 'vehicle_reports' AS table_name, 'crash_time' AS column_name, crash_time AS token, count(*) AS rows FROM vehicle_reports WHERE crash_time IN (SELECT token FROM tokens) GROUP BY crash_time
UNION ALL
SELECT 'vehicle_reports' AS table_name, 'state_registration' AS column_name, state_registration AS token, count(*) AS rows FROM vehicle_reports WHERE state_registration IN (SELECT token FROM tokens) GROUP BY state_registration
UNION ALL
SELECT 'vehicle_reports' AS table_name, 'vehicle_type' AS column_name, vehicle_type AS token, count(*) AS rows FROM vehicle_reports WHERE vehicle_type IN (SELECT token FROM tokens) GROUP BY vehicle_type
UNION ALL
SELECT 'vehicle_reports' AS table_name, 'vehicle_year' AS column_name, vehicle_year AS token, count(*) AS rows FROM vehicle_reports WHERE vehicle_year IN (SELECT token FROM tokens) GROUP BY vehicle_year
UNION ALL
SELECT 'vehicle_reports' AS table_name, 'vehicle_occupants' AS column_name, vehicle_occupants AS token, count(*) AS rows FROM vehicle_reports WHERE vehicle_occupants IN (SELECT token FROM tokens) GROUP BY vehicle_occupants
UNION ALL
SELECT 'vehicle_reports' AS table_name, 'driver_sex' AS column_name, driver_sex AS token, count(*) AS rows FROM vehicle_reports WHERE driver_sex IN (SELECT token FROM tokens) GROUP BY driver_sex
UNION ALL
SELECT 'vehicle_reports' AS table_name, 'driver_license_status' AS column_name, driver_license_status AS token, count(*) AS rows FROM vehicle_reports WHERE driver_license_status IN (SELECT token FROM tokens) GROUP BY driver_license_status
UNION ALL
SELECT 'vehicle_reports' AS table_name, 'vehicle_damage' AS column_name, vehicle_damage AS token, count(*) AS rows FROM vehicle_reports WHERE vehicle_damage IN (SELECT token FROM tokens) GROUP BY vehicle_damage
UNION ALL
SELECT 'vehicle_reports' AS table_name, 'contributing_factor_1' AS column_name, contributing_factor_1 AS token, count(*) AS rows FROM vehicle_reports WHERE contributing_factor_1 IN (SELECT token FROM tokens) GROUP BY contributing_factor_1
UNION ALL
SELECT 'person_reports' AS table_name, 'crash_date' AS column_name, crash_date AS token, count(*) AS rows FROM person_reports WHERE crash_date IN (SELECT token FROM tokens) GROUP BY crash_date
UNION ALL
SELECT 'person_reports' AS table_name, 'crash_time' AS column_name, crash_time AS token, count(*) AS rows FROM person_reports WHERE crash_time IN (SELECT token FROM tokens) GROUP BY crash_time
UNION ALL
SELECT 'person_reports' AS table_name, 'person_type' AS column_name, person_type AS token, count(*) AS rows FROM person_reports WHERE person_type IN (SELECT token FROM tokens) GROUP BY person_type
UNION ALL
SELECT 'person_reports' AS table_name, 'person_injury' AS column_name, person_injury AS token, count(*) AS rows FROM person_reports WHERE person_injury IN (SELECT token FROM tokens) GROUP BY person_injury
UNION ALL
SELECT 'person_reports' AS table_name, 'person_age' AS column_name, person_age AS token, count(*) AS rows FROM person_reports WHERE person_age IN (SELECT token FROM tokens) GROUP BY person_age
UNION ALL
SELECT 'person_reports' AS table_name, 'ejection' AS column_name, ejection AS token, count(*) AS rows FROM person_reports WHERE ejection IN (SELECT token FROM tokens) GROUP BY ejection
UNION ALL
SELECT 'person_reports' AS table_name, 'emotional_status' AS column_name, emotional_status AS token, count(*) AS rows FROM person_reports WHERE emotional_status IN (SELECT token FROM tokens) GROUP BY emotional_status
UNION ALL
SELECT 'person_reports' AS table_name, 'bodily_injury' AS column_name, bodily_injury AS token, count(*) AS rows FROM person_reports WHERE bodily_injury IN (SELECT token FROM tokens) GROUP BY bodily_injury
UNION ALL
SELECT 'person_reports' AS table_name, 'position_in_vehicle' AS column_name, position_in_vehicle AS token, count(*) AS rows FROM person_reports WHERE position_in_vehicle IN (SELECT token FROM tokens) GROUP BY position_in_vehicle
UNION ALL
SELECT 'person_reports' AS table_name, 'safety_equipment' AS column_name, safety_equipment AS token, count(*) AS rows FROM person_reports WHERE safety_equipment IN (SELECT token FROM tokens) GROUP BY safety_equipment
UNION ALL
SELECT 'person_reports' AS table_name, 'contributing_factor_1' AS column_name, contributing_factor_1 AS token, count(*) AS rows FROM person_reports WHERE contributing_factor_1 IN (SELECT token FROM tokens) GROUP BY contributing_factor_1
UNION ALL
SELECT 'person_reports' AS table_name, 'person_sex' AS column_name, person_sex AS token, count(*) AS rows FROM person_reports WHERE person_sex IN (SELECT token FROM tokens) GROUP BY person_sex
