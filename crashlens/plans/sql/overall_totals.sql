-- Sums of the yearly totals: distinct crash ids per year, vehicle and person rows in crash years.
SELECT CAST(sum(c.dc) AS BIGINT) AS total_crashes, CAST(sum(coalesce(v.nv, 0)) AS BIGINT) AS total_vehicles,
       CAST(sum(coalesce(p.np, 0)) AS BIGINT) AS total_persons
FROM (SELECT year, count(DISTINCT collision_id) AS dc FROM crashes GROUP BY year) c
LEFT JOIN (SELECT year, count(collision_id) AS nv FROM vehicles GROUP BY year) v ON c.year = v.year
LEFT JOIN (SELECT year, count(collision_id) AS np FROM persons GROUP BY year) p ON c.year = p.year
