-- Per year, distinct crash ids without any vehicle record.
SELECT year, count(*) AS crashes, count(*) FILTER (WHERE NOT has) AS without_vehicles,
       count(*) FILTER (WHERE NOT has) / count(*) AS share
FROM (SELECT DISTINCT year, collision_id, collision_id IN (SELECT collision_id FROM vehicle_reports) AS has FROM crashes)
GROUP BY year
