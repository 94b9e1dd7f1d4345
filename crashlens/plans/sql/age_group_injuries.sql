-- Persons, injured and killed per age group and person type.
SELECT CASE WHEN age IS NULL OR age < 0 OR age > 110 THEN 'unknown' WHEN age <= 17 THEN '0-17' WHEN age <= 24 THEN '18-24'
            WHEN age <= 44 THEN '25-44' WHEN age <= 64 THEN '45-64' ELSE '65+' END AS age_group,
       person_type, count(*) AS persons, count(*) FILTER (WHERE person_inj = 'Injured') AS injured,
       count(*) FILTER (WHERE person_inj = 'Killed') AS killed
FROM persons GROUP BY 1, 2
