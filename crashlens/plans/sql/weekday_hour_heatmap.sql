-- Crashes and injured per weekday (1 = Monday) and hour.
SELECT CAST(isodow(crash_date) AS INTEGER) AS weekday, CAST(substr(crash_time, 1, 2) AS INTEGER) AS hour,
       count(*) AS crashes, CAST(sum(coalesce(injured, 0)) AS BIGINT) AS injured
FROM crashes GROUP BY 1, 2
