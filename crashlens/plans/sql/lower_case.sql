-- First vehicle type in lower case.
SELECT collision_id, lower(vhc_1_code) AS vehicle_type FROM crashes
