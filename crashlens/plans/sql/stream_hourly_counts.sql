-- Crash rows and injured per one-hour window of crash time (UTC wall clock).
SELECT CAST(crash_date AS TIMESTAMP) + CAST(substr(crash_time, 1, 2) AS INTEGER) * INTERVAL 1 HOUR AS window_start,
       CAST(crash_date AS TIMESTAMP) + (CAST(substr(crash_time, 1, 2) AS INTEGER) + 1) * INTERVAL 1 HOUR AS window_end,
       count(*) AS crashes, CAST(sum(coalesce(injured, 0)) AS BIGINT) AS injured
FROM crashes WHERE crash_time IS NOT NULL GROUP BY 1, 2
