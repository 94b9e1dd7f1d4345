-- Rows, distinct rows, repeats, distinct ids and revised ids per raw feed.
SELECT 'crash_reports' AS table_name, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(n) AS BIGINT) - count(*) AS repeated_rows, count(DISTINCT collision_id) AS distinct_ids,
       (SELECT count(*) FROM (SELECT collision_id FROM (SELECT DISTINCT collision_id, crash_date, crash_time, borough, zip_code, latitude, longitude, on_street_name, cross_street_name, off_street_name, number_of_persons_injured, number_of_persons_killed, contributing_factor_vehicle_1, contributing_factor_vehicle_2, contributing_factor_vehicle_3, contributing_factor_vehicle_4, vehicle_type_code_1, vehicle_type_code_2, vehicle_type_code_3, vehicle_type_code_4, landed_at FROM crash_reports) GROUP BY collision_id HAVING count(*) > 1)) AS revised_ids
FROM (SELECT collision_id, crash_date, crash_time, borough, zip_code, latitude, longitude, on_street_name, cross_street_name, off_street_name, number_of_persons_injured, number_of_persons_killed, contributing_factor_vehicle_1, contributing_factor_vehicle_2, contributing_factor_vehicle_3, contributing_factor_vehicle_4, vehicle_type_code_1, vehicle_type_code_2, vehicle_type_code_3, vehicle_type_code_4, landed_at, count(*) AS n FROM crash_reports GROUP BY ALL)
UNION ALL
SELECT 'vehicle_reports' AS table_name, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(n) AS BIGINT) - count(*) AS repeated_rows, count(DISTINCT unique_id) AS distinct_ids,
       (SELECT count(*) FROM (SELECT unique_id FROM (SELECT DISTINCT unique_id, collision_id, crash_date, crash_time, state_registration, vehicle_type, vehicle_year, vehicle_occupants, driver_sex, driver_license_status, vehicle_damage, contributing_factor_1, landed_at FROM vehicle_reports) GROUP BY unique_id HAVING count(*) > 1)) AS revised_ids
FROM (SELECT unique_id, collision_id, crash_date, crash_time, state_registration, vehicle_type, vehicle_year, vehicle_occupants, driver_sex, driver_license_status, vehicle_damage, contributing_factor_1, landed_at, count(*) AS n FROM vehicle_reports GROUP BY ALL)
UNION ALL
SELECT 'person_reports' AS table_name, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(n) AS BIGINT) - count(*) AS repeated_rows, count(DISTINCT unique_id) AS distinct_ids,
       (SELECT count(*) FROM (SELECT unique_id FROM (SELECT DISTINCT unique_id, collision_id, crash_date, crash_time, vehicle_id, person_type, person_injury, person_age, ejection, emotional_status, bodily_injury, position_in_vehicle, safety_equipment, contributing_factor_1, person_sex, landed_at FROM person_reports) GROUP BY unique_id HAVING count(*) > 1)) AS revised_ids
FROM (SELECT unique_id, collision_id, crash_date, crash_time, vehicle_id, person_type, person_injury, person_age, ejection, emotional_status, bodily_injury, position_in_vehicle, safety_equipment, contributing_factor_1, person_sex, landed_at, count(*) AS n FROM person_reports GROUP BY ALL)
