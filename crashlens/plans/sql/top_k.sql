-- The ten most frequent first vehicle types.
SELECT vhc_1_code, count(*) AS count FROM crashes WHERE vhc_1_code IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
