-- Crash rows per first vehicle type.
SELECT vhc_1_code AS vhc_type, count(*) AS amount FROM crashes GROUP BY 1
