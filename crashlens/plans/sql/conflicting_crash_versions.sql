-- Crashes whose records disagree across arrivals, with the columns that changed.
SELECT collision_id, versions, list_filter([c0, c1, c2, c3, c4, c5, c6, c7, c8, c9, c10, c11, c12, c13, c14, c15, c16, c17, c18], lambda x: x IS NOT NULL) AS changed_columns,
       first_landed, last_landed
FROM (SELECT collision_id,
       (SELECT count(*) FROM (SELECT DISTINCT borough, contributing_factor_vehicle_1, contributing_factor_vehicle_2, contributing_factor_vehicle_3, contributing_factor_vehicle_4, crash_date, crash_time, cross_street_name, latitude, longitude, number_of_persons_injured, number_of_persons_killed, off_street_name, on_street_name, vehicle_type_code_1, vehicle_type_code_2, vehicle_type_code_3, vehicle_type_code_4, zip_code FROM crash_reports r2 WHERE r2.collision_id = r.collision_id)) AS versions,
       CASE WHEN count(DISTINCT borough) + max(CASE WHEN borough IS NULL THEN 1 ELSE 0 END) > 1 THEN 'borough' END AS c0, CASE WHEN count(DISTINCT contributing_factor_vehicle_1) + max(CASE WHEN contributing_factor_vehicle_1 IS NULL THEN 1 ELSE 0 END) > 1 THEN 'contributing_factor_vehicle_1' END AS c1, CASE WHEN count(DISTINCT contributing_factor_vehicle_2) + max(CASE WHEN contributing_factor_vehicle_2 IS NULL THEN 1 ELSE 0 END) > 1 THEN 'contributing_factor_vehicle_2' END AS c2, CASE WHEN count(DISTINCT contributing_factor_vehicle_3) + max(CASE WHEN contributing_factor_vehicle_3 IS NULL THEN 1 ELSE 0 END) > 1 THEN 'contributing_factor_vehicle_3' END AS c3, CASE WHEN count(DISTINCT contributing_factor_vehicle_4) + max(CASE WHEN contributing_factor_vehicle_4 IS NULL THEN 1 ELSE 0 END) > 1 THEN 'contributing_factor_vehicle_4' END AS c4, CASE WHEN count(DISTINCT crash_date) + max(CASE WHEN crash_date IS NULL THEN 1 ELSE 0 END) > 1 THEN 'crash_date' END AS c5, CASE WHEN count(DISTINCT crash_time) + max(CASE WHEN crash_time IS NULL THEN 1 ELSE 0 END) > 1 THEN 'crash_time' END AS c6, CASE WHEN count(DISTINCT cross_street_name) + max(CASE WHEN cross_street_name IS NULL THEN 1 ELSE 0 END) > 1 THEN 'cross_street_name' END AS c7, CASE WHEN count(DISTINCT latitude) + max(CASE WHEN latitude IS NULL THEN 1 ELSE 0 END) > 1 THEN 'latitude' END AS c8, CASE WHEN count(DISTINCT longitude) + max(CASE WHEN longitude IS NULL THEN 1 ELSE 0 END) > 1 THEN 'longitude' END AS c9, CASE WHEN count(DISTINCT number_of_persons_injured) + max(CASE WHEN number_of_persons_injured IS NULL THEN 1 ELSE 0 END) > 1 THEN 'number_of_persons_injured' END AS c10, CASE WHEN count(DISTINCT number_of_persons_killed) + max(CASE WHEN number_of_persons_killed IS NULL THEN 1 ELSE 0 END) > 1 THEN 'number_of_persons_killed' END AS c11, CASE WHEN count(DISTINCT off_street_name) + max(CASE WHEN off_street_name IS NULL THEN 1 ELSE 0 END) > 1 THEN 'off_street_name' END AS c12, CASE WHEN count(DISTINCT on_street_name) + max(CASE WHEN on_street_name IS NULL THEN 1 ELSE 0 END) > 1 THEN 'on_street_name' END AS c13, CASE WHEN count(DISTINCT vehicle_type_code_1) + max(CASE WHEN vehicle_type_code_1 IS NULL THEN 1 ELSE 0 END) > 1 THEN 'vehicle_type_code_1' END AS c14, CASE WHEN count(DISTINCT vehicle_type_code_2) + max(CASE WHEN vehicle_type_code_2 IS NULL THEN 1 ELSE 0 END) > 1 THEN 'vehicle_type_code_2' END AS c15, CASE WHEN count(DISTINCT vehicle_type_code_3) + max(CASE WHEN vehicle_type_code_3 IS NULL THEN 1 ELSE 0 END) > 1 THEN 'vehicle_type_code_3' END AS c16, CASE WHEN count(DISTINCT vehicle_type_code_4) + max(CASE WHEN vehicle_type_code_4 IS NULL THEN 1 ELSE 0 END) > 1 THEN 'vehicle_type_code_4' END AS c17, CASE WHEN count(DISTINCT zip_code) + max(CASE WHEN zip_code IS NULL THEN 1 ELSE 0 END) > 1 THEN 'zip_code' END AS c18,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
      FROM crash_reports r GROUP BY collision_id)
WHERE versions >= 2
