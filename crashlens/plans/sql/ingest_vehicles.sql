-- Typed vehicle rows of 2012-2023.
SELECT unique_id, collision_id, crash_date, crash_time, vhc_type, vhc_dmg, dr_sex, dr_lic_status, vhc_year, vhc_occupants, state_reg, contr_f, year
FROM vehicles
