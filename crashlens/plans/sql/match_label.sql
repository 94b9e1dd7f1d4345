-- Typed crashes whose first vehicle type is passenger vehicle in any case.
SELECT collision_id, crash_date, crash_time, borough, injured, killed, vhc_1_code, contr_f_vhc_1, vhc_2_code, contr_f_vhc_2, vhc_3_code, contr_f_vhc_3, vhc_4_code, contr_f_vhc_4, latitude, longitude, on_street_name, cross_street_name, year FROM crashes WHERE lower(vhc_1_code) = 'passenger vehicle'
