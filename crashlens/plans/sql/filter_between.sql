-- Typed crashes of 2016-2022.
SELECT collision_id, crash_date, crash_time, borough, injured, killed, vhc_1_code, contr_f_vhc_1, vhc_2_code, contr_f_vhc_2, vhc_3_code, contr_f_vhc_3, vhc_4_code, contr_f_vhc_4, latitude, longitude, on_street_name, cross_street_name, year FROM crashes WHERE year BETWEEN 2016 AND 2022
