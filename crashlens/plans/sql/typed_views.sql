-- Typed crash, vehicle and person rows, as the ingest jobs load them, written
-- for DuckDB over the raw tables: the shared head of the reference queries in
-- this folder (each query file is appended to it).  crashes_all, vehicles_all
-- and persons_all hold every dated row; crashes, vehicles and persons only
-- the default years 2012-2023.
tokens AS (
    SELECT unnest(['', 'N/A', 'NA', 'NULL', 'null', 'nan', 'NaN', '-NaN', '-nan', 'n/a', '#N/A', '#N/A N/A',
                   '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN']) AS token
),
crashes_all AS (
    SELECT *, CAST(year(crash_date) AS INTEGER) AS year FROM (
        SELECT collision_id AS collision_id,
        CASE WHEN regexp_full_match(crash_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(crash_date, '%m/%d/%Y')::DATE WHEN regexp_full_match(crash_date, '\d{4}-\d{2}-\d{2}(T.*)?') THEN try_strptime(substr(crash_date, 1, 10), '%Y-%m-%d')::DATE END AS crash_date,
        CASE WHEN regexp_full_match(crash_time, '\d{1,2}:\d{2}') AND TRY_CAST(split_part(crash_time, ':', 1) AS INTEGER) <= 23 AND TRY_CAST(split_part(crash_time, ':', 2) AS INTEGER) <= 59 THEN lpad(split_part(crash_time, ':', 1), 2, '0') || ':' || split_part(crash_time, ':', 2) || ':00' END AS crash_time,
        CASE WHEN borough IN (SELECT token FROM tokens) THEN NULL ELSE borough END AS borough,
        CASE WHEN regexp_full_match(number_of_persons_injured, '[+-]?\d+(\.0*)?') THEN CAST(regexp_extract(number_of_persons_injured, '^([+-]?\d+)', 1) AS INTEGER) END AS injured,
        CASE WHEN regexp_full_match(number_of_persons_killed, '[+-]?\d+(\.0*)?') THEN CAST(regexp_extract(number_of_persons_killed, '^([+-]?\d+)', 1) AS INTEGER) END AS killed,
        CASE WHEN vehicle_type_code_1 IN (SELECT token FROM tokens) THEN NULL ELSE vehicle_type_code_1 END AS vhc_1_code,
        CASE WHEN contributing_factor_vehicle_1 IN (SELECT token FROM tokens) THEN NULL ELSE contributing_factor_vehicle_1 END AS contr_f_vhc_1,
        CASE WHEN vehicle_type_code_2 IN (SELECT token FROM tokens) THEN NULL ELSE vehicle_type_code_2 END AS vhc_2_code,
        CASE WHEN contributing_factor_vehicle_2 IN (SELECT token FROM tokens) THEN NULL ELSE contributing_factor_vehicle_2 END AS contr_f_vhc_2,
        CASE WHEN vehicle_type_code_3 IN (SELECT token FROM tokens) THEN NULL ELSE vehicle_type_code_3 END AS vhc_3_code,
        CASE WHEN contributing_factor_vehicle_3 IN (SELECT token FROM tokens) THEN NULL ELSE contributing_factor_vehicle_3 END AS contr_f_vhc_3,
        CASE WHEN vehicle_type_code_4 IN (SELECT token FROM tokens) THEN NULL ELSE vehicle_type_code_4 END AS vhc_4_code,
        CASE WHEN contributing_factor_vehicle_4 IN (SELECT token FROM tokens) THEN NULL ELSE contributing_factor_vehicle_4 END AS contr_f_vhc_4,
        TRY_CAST(CASE WHEN latitude IN (SELECT token FROM tokens) THEN NULL ELSE latitude END AS DOUBLE) AS latitude,
        TRY_CAST(CASE WHEN longitude IN (SELECT token FROM tokens) THEN NULL ELSE longitude END AS DOUBLE) AS longitude,
        CASE WHEN on_street_name IN (SELECT token FROM tokens) THEN NULL ELSE on_street_name END AS on_street_name,
        CASE WHEN cross_street_name IN (SELECT token FROM tokens) THEN NULL ELSE cross_street_name END AS cross_street_name,
        latitude AS lat_text, longitude AS lon_text, landed_at
        FROM crash_reports)
    WHERE crash_date IS NOT NULL
),
crashes_unfiltered AS (
    SELECT *, CAST(year(crash_date) AS INTEGER) AS year FROM (
        SELECT collision_id AS collision_id,
        CASE WHEN regexp_full_match(crash_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(crash_date, '%m/%d/%Y')::DATE WHEN regexp_full_match(crash_date, '\d{4}-\d{2}-\d{2}(T.*)?') THEN try_strptime(substr(crash_date, 1, 10), '%Y-%m-%d')::DATE END AS crash_date,
        CASE WHEN regexp_full_match(crash_time, '\d{1,2}:\d{2}') AND TRY_CAST(split_part(crash_time, ':', 1) AS INTEGER) <= 23 AND TRY_CAST(split_part(crash_time, ':', 2) AS INTEGER) <= 59 THEN lpad(split_part(crash_time, ':', 1), 2, '0') || ':' || split_part(crash_time, ':', 2) || ':00' END AS crash_time,
        CASE WHEN borough IN (SELECT token FROM tokens) THEN NULL ELSE borough END AS borough,
        CASE WHEN regexp_full_match(number_of_persons_injured, '[+-]?\d+(\.0*)?') THEN CAST(regexp_extract(number_of_persons_injured, '^([+-]?\d+)', 1) AS INTEGER) END AS injured,
        CASE WHEN regexp_full_match(number_of_persons_killed, '[+-]?\d+(\.0*)?') THEN CAST(regexp_extract(number_of_persons_killed, '^([+-]?\d+)', 1) AS INTEGER) END AS killed,
        CASE WHEN vehicle_type_code_1 IN (SELECT token FROM tokens) THEN NULL ELSE vehicle_type_code_1 END AS vhc_1_code,
        CASE WHEN contributing_factor_vehicle_1 IN (SELECT token FROM tokens) THEN NULL ELSE contributing_factor_vehicle_1 END AS contr_f_vhc_1,
        CASE WHEN vehicle_type_code_2 IN (SELECT token FROM tokens) THEN NULL ELSE vehicle_type_code_2 END AS vhc_2_code,
        CASE WHEN contributing_factor_vehicle_2 IN (SELECT token FROM tokens) THEN NULL ELSE contributing_factor_vehicle_2 END AS contr_f_vhc_2,
        CASE WHEN vehicle_type_code_3 IN (SELECT token FROM tokens) THEN NULL ELSE vehicle_type_code_3 END AS vhc_3_code,
        CASE WHEN contributing_factor_vehicle_3 IN (SELECT token FROM tokens) THEN NULL ELSE contributing_factor_vehicle_3 END AS contr_f_vhc_3,
        CASE WHEN vehicle_type_code_4 IN (SELECT token FROM tokens) THEN NULL ELSE vehicle_type_code_4 END AS vhc_4_code,
        CASE WHEN contributing_factor_vehicle_4 IN (SELECT token FROM tokens) THEN NULL ELSE contributing_factor_vehicle_4 END AS contr_f_vhc_4,
        TRY_CAST(CASE WHEN latitude IN (SELECT token FROM tokens) THEN NULL ELSE latitude END AS DOUBLE) AS latitude,
        TRY_CAST(CASE WHEN longitude IN (SELECT token FROM tokens) THEN NULL ELSE longitude END AS DOUBLE) AS longitude,
        CASE WHEN on_street_name IN (SELECT token FROM tokens) THEN NULL ELSE on_street_name END AS on_street_name,
        CASE WHEN cross_street_name IN (SELECT token FROM tokens) THEN NULL ELSE cross_street_name END AS cross_street_name,
        latitude AS lat_text, longitude AS lon_text, landed_at
        FROM crash_reports)
),
crashes AS (SELECT * FROM crashes_all WHERE year BETWEEN 2012 AND 2023),
vehicles_all AS (
    SELECT *, CAST(year(crash_date) AS INTEGER) AS year FROM (
        SELECT unique_id AS unique_id,
        collision_id AS collision_id,
        CASE WHEN regexp_full_match(crash_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(crash_date, '%m/%d/%Y')::DATE WHEN regexp_full_match(crash_date, '\d{4}-\d{2}-\d{2}(T.*)?') THEN try_strptime(substr(crash_date, 1, 10), '%Y-%m-%d')::DATE END AS crash_date,
        CASE WHEN regexp_full_match(crash_time, '\d{1,2}:\d{2}') AND TRY_CAST(split_part(crash_time, ':', 1) AS INTEGER) <= 23 AND TRY_CAST(split_part(crash_time, ':', 2) AS INTEGER) <= 59 THEN lpad(split_part(crash_time, ':', 1), 2, '0') || ':' || split_part(crash_time, ':', 2) || ':00' END AS crash_time,
        CASE WHEN vehicle_type IN (SELECT token FROM tokens) THEN NULL ELSE vehicle_type END AS vhc_type,
        CASE WHEN vehicle_damage IN (SELECT token FROM tokens) THEN NULL ELSE vehicle_damage END AS vhc_dmg,
        CASE WHEN driver_sex IN (SELECT token FROM tokens) THEN NULL ELSE driver_sex END AS dr_sex,
        CASE WHEN driver_license_status IN (SELECT token FROM tokens) THEN NULL ELSE driver_license_status END AS dr_lic_status,
        CASE WHEN regexp_full_match(vehicle_year, '[+-]?\d+(\.0*)?') THEN CAST(regexp_extract(vehicle_year, '^([+-]?\d+)', 1) AS INTEGER) END AS vhc_year,
        CASE WHEN regexp_full_match(vehicle_occupants, '[+-]?\d+(\.0*)?') THEN CAST(regexp_extract(vehicle_occupants, '^([+-]?\d+)', 1) AS INTEGER) END AS vhc_occupants,
        CASE WHEN state_registration IN (SELECT token FROM tokens) THEN NULL ELSE state_registration END AS state_reg,
        CASE WHEN contributing_factor_1 IN (SELECT token FROM tokens) THEN NULL ELSE contributing_factor_1 END AS contr_f, landed_at
        FROM vehicle_reports)
    WHERE crash_date IS NOT NULL
),
vehicles AS (SELECT * FROM vehicles_all WHERE year BETWEEN 2012 AND 2023),
persons_all AS (
    SELECT *, CAST(year(crash_date) AS INTEGER) AS year FROM (
        SELECT unique_id AS unique_id,
        collision_id AS collision_id,
        CASE WHEN regexp_full_match(crash_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(crash_date, '%m/%d/%Y')::DATE WHEN regexp_full_match(crash_date, '\d{4}-\d{2}-\d{2}(T.*)?') THEN try_strptime(substr(crash_date, 1, 10), '%Y-%m-%d')::DATE END AS crash_date,
        CASE WHEN regexp_full_match(crash_time, '\d{1,2}:\d{2}') AND TRY_CAST(split_part(crash_time, ':', 1) AS INTEGER) <= 23 AND TRY_CAST(split_part(crash_time, ':', 2) AS INTEGER) <= 59 THEN lpad(split_part(crash_time, ':', 1), 2, '0') || ':' || split_part(crash_time, ':', 2) || ':00' END AS crash_time,
        CASE WHEN ejection IN (SELECT token FROM tokens) THEN NULL ELSE ejection END AS ejection,
        CASE WHEN bodily_injury IN (SELECT token FROM tokens) THEN NULL ELSE bodily_injury END AS body_inj,
        CASE WHEN person_injury IN (SELECT token FROM tokens) THEN NULL ELSE person_injury END AS person_inj,
        CASE WHEN position_in_vehicle IN (SELECT token FROM tokens) THEN NULL ELSE position_in_vehicle END AS pos_in_vhc,
        CASE WHEN safety_equipment IN (SELECT token FROM tokens) THEN NULL ELSE safety_equipment END AS safety_equip,
        CASE WHEN person_type IN (SELECT token FROM tokens) THEN NULL ELSE person_type END AS person_type,
        CASE WHEN regexp_full_match(person_age, '[+-]?\d+(\.0*)?') THEN CAST(regexp_extract(person_age, '^([+-]?\d+)', 1) AS INTEGER) END AS age,
        CASE WHEN person_sex IN (SELECT token FROM tokens) THEN NULL ELSE person_sex END AS sex,
        CASE WHEN emotional_status IN (SELECT token FROM tokens) THEN NULL ELSE emotional_status END AS emot_status,
        CASE WHEN contributing_factor_1 IN (SELECT token FROM tokens) THEN NULL ELSE contributing_factor_1 END AS contr_f, landed_at
        FROM person_reports)
    WHERE crash_date IS NOT NULL
),
persons AS (SELECT * FROM persons_all WHERE year BETWEEN 2012 AND 2023),
norm_names AS (
    SELECT DISTINCT v AS raw_name,
        nullif(upper(trim(regexp_replace(regexp_replace(nfc_normalize(v), '\p{Pd}', '-', 'g'), '\s+', ' ', 'g'))), '') AS norm
    FROM (SELECT on_street_name AS v FROM crash_reports UNION SELECT cross_street_name FROM crash_reports
          UNION SELECT vehicle_type FROM vehicle_reports
          UNION SELECT vehicle_type_code_1 FROM crash_reports UNION SELECT vehicle_type_code_2 FROM crash_reports)
    WHERE v IS NOT NULL AND v NOT IN (SELECT token FROM tokens)
)
