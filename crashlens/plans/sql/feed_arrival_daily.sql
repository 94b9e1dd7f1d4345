-- Rows landing per feed and day, with the late and the undated among them.
SELECT feed, landed_day, count(*) AS rows,
       count(*) FILTER (WHERE datediff('day', d, landed_day) > 30) AS late_rows, count(*) FILTER (WHERE d IS NULL) AS undated_rows
FROM (SELECT 'crashes' AS feed, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landed_day,
             CASE WHEN regexp_full_match(crash_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(crash_date, '%m/%d/%Y')::DATE
                  WHEN regexp_full_match(crash_date, '\d{4}-\d{2}-\d{2}(T.*)?') THEN try_strptime(substr(crash_date, 1, 10), '%Y-%m-%d')::DATE END AS d
      FROM crash_reports
      UNION ALL
      SELECT 'vehicles', CAST(landed_at AT TIME ZONE 'UTC' AS DATE),
             CASE WHEN regexp_full_match(crash_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(crash_date, '%m/%d/%Y')::DATE
                  WHEN regexp_full_match(crash_date, '\d{4}-\d{2}-\d{2}(T.*)?') THEN try_strptime(substr(crash_date, 1, 10), '%Y-%m-%d')::DATE END
      FROM vehicle_reports
      UNION ALL
      SELECT 'persons', CAST(landed_at AT TIME ZONE 'UTC' AS DATE),
             CASE WHEN regexp_full_match(crash_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(crash_date, '%m/%d/%Y')::DATE
                  WHEN regexp_full_match(crash_date, '\d{4}-\d{2}-\d{2}(T.*)?') THEN try_strptime(substr(crash_date, 1, 10), '%Y-%m-%d')::DATE END
      FROM person_reports)
GROUP BY 1, 2
