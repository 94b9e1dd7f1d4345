-- Typed person rows of 2012-2023.
SELECT unique_id, collision_id, crash_date, crash_time, ejection, body_inj, person_inj, pos_in_vhc, safety_equip, person_type, age, sex, emot_status, contr_f, year
FROM persons
