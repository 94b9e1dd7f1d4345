-- Dated raw rows per feed, crash year and arrival lag bucket.
SELECT feed, CAST(year(crash_date) AS INTEGER) AS year,
       CASE WHEN lag < 0 THEN 'negative' WHEN lag <= 14 THEN '0-14' WHEN lag <= 120 THEN '15-120' WHEN lag <= 364 THEN '121-364' ELSE '365+' END AS lag_bucket,
       count(*) AS rows
FROM (SELECT 'crashes' AS feed, crash_date, datediff('day', crash_date, CAST(landed_at AT TIME ZONE 'UTC' AS DATE)) AS lag FROM crashes_all
      UNION ALL SELECT 'vehicles', crash_date, datediff('day', crash_date, CAST(landed_at AT TIME ZONE 'UTC' AS DATE)) FROM vehicles_all
      UNION ALL SELECT 'persons', crash_date, datediff('day', crash_date, CAST(landed_at AT TIME ZONE 'UTC' AS DATE)) FROM persons_all)
GROUP BY 1, 2, 3
