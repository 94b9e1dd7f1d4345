-- Crash rows, injured and killed per year, month and hour of day.
SELECT year, CAST(month(crash_date) AS INTEGER) AS month, CAST(substr(crash_time, 1, 2) AS INTEGER) AS hour,
       coalesce(substr(crash_time, 1, 2), '') || ':00 - ' || coalesce(substr(crash_time, 1, 2), '') || ':59' AS time_interval,
       count(*) AS all_amount, CAST(sum(coalesce(injured, 0)) AS BIGINT) AS injured_am,
       CAST(sum(coalesce(killed, 0)) AS BIGINT) AS killed_am
FROM crashes GROUP BY 1, 2, 3, 4 ORDER BY 1, 2, 3 NULLS LAST
