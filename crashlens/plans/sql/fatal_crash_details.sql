-- Current fatal crashes with their vehicle count and persons killed.
SELECT c.collision_id, c.d AS crash_date, c.borough, c.killed, coalesce(v.n, 0) AS vehicles, coalesce(p.n, 0) AS persons_killed
FROM (SELECT collision_id,
             CASE WHEN regexp_full_match(crash_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(crash_date, '%m/%d/%Y')::DATE
                  WHEN regexp_full_match(crash_date, '\d{4}-\d{2}-\d{2}(T.*)?') THEN try_strptime(substr(crash_date, 1, 10), '%Y-%m-%d')::DATE END AS d,
             CASE WHEN borough IN (SELECT token FROM tokens) THEN NULL ELSE borough END AS borough,
             CASE WHEN regexp_full_match(number_of_persons_killed, '[+-]?\d+(\.0*)?') THEN CAST(regexp_extract(number_of_persons_killed, '^([+-]?\d+)', 1) AS INTEGER) END AS killed
      FROM (SELECT DISTINCT * FROM crash_reports QUALIFY landed_at = max(landed_at) OVER (PARTITION BY collision_id))) c
LEFT JOIN (SELECT collision_id, count(DISTINCT unique_id) AS n FROM vehicle_reports GROUP BY 1) v USING (collision_id)
LEFT JOIN (SELECT collision_id, count(DISTINCT unique_id) AS n
           FROM (SELECT DISTINCT * FROM person_reports QUALIFY landed_at = max(landed_at) OVER (PARTITION BY unique_id))
           WHERE person_injury = 'Killed' GROUP BY 1) p USING (collision_id)
WHERE year(c.d) BETWEEN 2012 AND 2023 AND c.killed > 0
