-- Person rows that are undated or landed more than 30 days after the crash.
SELECT unique_id, collision_id, d AS crash_date, landed_at, CAST(datediff('day', d, CAST(landed_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS lag_days
FROM (SELECT unique_id, collision_id, landed_at,
             CASE WHEN regexp_full_match(crash_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(crash_date, '%m/%d/%Y')::DATE
                  WHEN regexp_full_match(crash_date, '\d{4}-\d{2}-\d{2}(T.*)?') THEN try_strptime(substr(crash_date, 1, 10), '%Y-%m-%d')::DATE END AS d
      FROM person_reports)
WHERE d IS NULL OR datediff('day', d, CAST(landed_at AT TIME ZONE 'UTC' AS DATE)) > 30
