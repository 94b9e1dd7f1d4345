-- Vehicles and injury-crash vehicles per license status and driver sex.
SELECT dr_lic_status, dr_sex, count(*) AS vehicles,
       count(*) FILTER (WHERE collision_id IN (SELECT collision_id FROM crashes WHERE injured > 0)) AS injury_vehicles,
       count(*) FILTER (WHERE collision_id IN (SELECT collision_id FROM crashes WHERE injured > 0)) / count(*) AS injury_share
FROM vehicles GROUP BY 1, 2
