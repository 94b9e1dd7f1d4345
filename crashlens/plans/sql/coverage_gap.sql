-- Per year, distinct crash ids minus distinct ids in the vehicle and person feeds.
SELECT c.year, c.dc - coalesce(v.dv, 0) AS no_vhc_data_am, c.dc - coalesce(p.dp, 0) AS no_person_data_am FROM (SELECT year, count(DISTINCT collision_id) AS dc FROM crashes GROUP BY 1) c LEFT JOIN (SELECT year, count(DISTINCT collision_id) AS dv FROM vehicles GROUP BY 1) v USING (year) LEFT JOIN (SELECT year, count(DISTINCT collision_id) AS dp FROM persons GROUP BY 1) p USING (year)
