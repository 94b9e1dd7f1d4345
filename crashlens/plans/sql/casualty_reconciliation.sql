-- Per crash year: reported injured against listed injured persons.
SELECT CAST(year(c.d) AS INTEGER) AS year, count(*) AS collisions,
       count(*) FILTER (WHERE c.reported = coalesce(p.listed, 0)) AS matching,
       count(*) FILTER (WHERE c.reported > coalesce(p.listed, 0)) AS crash_higher,
       count(*) FILTER (WHERE c.reported < coalesce(p.listed, 0)) AS persons_higher
FROM (SELECT collision_id,
             CASE WHEN regexp_full_match(crash_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(crash_date, '%m/%d/%Y')::DATE
                  WHEN regexp_full_match(crash_date, '\d{4}-\d{2}-\d{2}(T.*)?') THEN try_strptime(substr(crash_date, 1, 10), '%Y-%m-%d')::DATE END AS d,
             CASE WHEN regexp_full_match(number_of_persons_injured, '[+-]?\d+(\.0*)?') THEN CAST(regexp_extract(number_of_persons_injured, '^([+-]?\d+)', 1) AS INTEGER) END AS reported
      FROM (SELECT DISTINCT * FROM crash_reports QUALIFY landed_at = max(landed_at) OVER (PARTITION BY collision_id))) c
LEFT JOIN (SELECT collision_id, count(*) FILTER (WHERE person_injury = 'Injured') AS listed
           FROM (SELECT DISTINCT * FROM person_reports QUALIFY landed_at = max(landed_at) OVER (PARTITION BY unique_id)) GROUP BY 1) p
  USING (collision_id)
WHERE year(c.d) BETWEEN 2012 AND 2023 AND c.reported IS NOT NULL
GROUP BY 1
