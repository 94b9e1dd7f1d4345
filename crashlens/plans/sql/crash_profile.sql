-- Crash rows per year, injured count, borough, first vehicle type and first factor.
SELECT year, injured, count(*) AS inj_am, CAST(NULL AS INTEGER) AS killed, CAST(NULL AS BIGINT) AS killed_am,
       borough, count(*) AS borough_am, vhc_1_code AS vhc_type, count(*) AS vhc_type_am,
       contr_f_vhc_1 AS contr_f, count(*) AS contr_f_am
FROM crashes GROUP BY year, injured, borough, vhc_1_code, contr_f_vhc_1
