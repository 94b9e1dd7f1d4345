-- Vehicles per age in years at the crash.
SELECT CAST(year - vhc_year AS INTEGER) AS age, count(*) AS vehicles
FROM vehicles WHERE vhc_year IS NOT NULL AND vhc_year >= 1950 AND vhc_year <= year + 1 GROUP BY 1
