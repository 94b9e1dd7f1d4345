-- Pedestrians, injured and killed per hour of day.
SELECT CAST(substr(crash_time, 1, 2) AS INTEGER) AS hour, count(*) AS pedestrians,
       count(*) FILTER (WHERE person_inj = 'Injured') AS injured, count(*) FILTER (WHERE person_inj = 'Killed') AS killed
FROM persons WHERE person_type = 'Pedestrian' GROUP BY 1
