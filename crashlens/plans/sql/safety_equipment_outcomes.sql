-- Occupant outcomes per safety equipment value.
SELECT safety_equip, count(*) AS persons, count(*) FILTER (WHERE person_inj = 'Injured') AS injured,
       count(*) FILTER (WHERE person_inj = 'Killed') AS killed,
       (count(*) FILTER (WHERE person_inj = 'Injured') + count(*) FILTER (WHERE person_inj = 'Killed')) / count(*) AS harm_rate
FROM persons WHERE person_type = 'Occupant' GROUP BY safety_equip
