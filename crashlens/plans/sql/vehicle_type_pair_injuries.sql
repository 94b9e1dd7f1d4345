-- Injury-crash rate per unordered pair of the first two normalized vehicle types.
SELECT least(a.norm, b.norm) AS type_a, greatest(a.norm, b.norm) AS type_b, count(*) AS crashes,
       count(*) FILTER (WHERE c.injured > 0) AS injury_crashes,
       count(*) FILTER (WHERE c.injured > 0) / count(*) AS injury_rate
FROM crashes c JOIN norm_names a ON a.raw_name = c.vhc_1_code JOIN norm_names b ON b.raw_name = c.vhc_2_code
WHERE a.norm IS NOT NULL AND b.norm IS NOT NULL
GROUP BY 1, 2
