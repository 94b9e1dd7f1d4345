-- Raw crash rows with missing-value tokens read as NULL.
SELECT collision_id, CASE WHEN crash_date IN (SELECT token FROM tokens) THEN NULL ELSE crash_date END AS crash_date, CASE WHEN crash_time IN (SELECT token FROM tokens) THEN NULL ELSE crash_time END AS crash_time, CASE WHEN borough IN (SELECT token FROM tokens) THEN NULL ELSE borough END AS borough, CASE WHEN zip_code IN (SELECT token FROM tokens) THEN NULL ELSE zip_code END AS zip_code, CASE WHEN latitude IN (SELECT token FROM tokens) THEN NULL ELSE latitude END AS latitude, CASE WHEN longitude IN (SELECT token FROM tokens) THEN NULL ELSE longitude END AS longitude, CASE WHEN on_street_name IN (SELECT token FROM tokens) THEN NULL ELSE on_street_name END AS on_street_name, CASE WHEN cross_street_name IN (SELECT token FROM tokens) THEN NULL ELSE cross_street_name END AS cross_street_name, CASE WHEN off_street_name IN (SELECT token FROM tokens) THEN NULL ELSE off_street_name END AS off_street_name, CASE WHEN number_of_persons_injured IN (SELECT token FROM tokens) THEN NULL ELSE number_of_persons_injured END AS number_of_persons_injured, CASE WHEN number_of_persons_killed IN (SELECT token FROM tokens) THEN NULL ELSE number_of_persons_killed END AS number_of_persons_killed, CASE WHEN contributing_factor_vehicle_1 IN (SELECT token FROM tokens) THEN NULL ELSE contributing_factor_vehicle_1 END AS contributing_factor_vehicle_1, CASE WHEN contributing_factor_vehicle_2 IN (SELECT token FROM tokens) THEN NULL ELSE contributing_factor_vehicle_2 END AS contributing_factor_vehicle_2, CASE WHEN contributing_factor_vehicle_3 IN (SELECT token FROM tokens) THEN NULL ELSE contributing_factor_vehicle_3 END AS contributing_factor_vehicle_3, CASE WHEN contributing_factor_vehicle_4 IN (SELECT token FROM tokens) THEN NULL ELSE contributing_factor_vehicle_4 END AS contributing_factor_vehicle_4, CASE WHEN vehicle_type_code_1 IN (SELECT token FROM tokens) THEN NULL ELSE vehicle_type_code_1 END AS vehicle_type_code_1, CASE WHEN vehicle_type_code_2 IN (SELECT token FROM tokens) THEN NULL ELSE vehicle_type_code_2 END AS vehicle_type_code_2, CASE WHEN vehicle_type_code_3 IN (SELECT token FROM tokens) THEN NULL ELSE vehicle_type_code_3 END AS vehicle_type_code_3, CASE WHEN vehicle_type_code_4 IN (SELECT token FROM tokens) THEN NULL ELSE vehicle_type_code_4 END AS vehicle_type_code_4, landed_at FROM crash_reports
