-- Crashes per number of distinct vehicle records (any date).
SELECT CAST(coalesce(v.n, 0) AS BIGINT) AS vehicles, count(*) AS crashes
FROM (SELECT DISTINCT collision_id FROM crashes) c
LEFT JOIN (SELECT collision_id, count(DISTINCT unique_id) AS n FROM vehicle_reports GROUP BY collision_id) v USING (collision_id)
GROUP BY 1
