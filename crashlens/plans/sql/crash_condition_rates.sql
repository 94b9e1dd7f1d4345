-- Hours and crashes of each combination of weather and light.
, latest AS (
    SELECT DISTINCT ON (collision_id) * FROM crashes_unfiltered ORDER BY collision_id, landed_at DESC
),
moments AS (
    SELECT DISTINCT ON (observed_at) observed_at AT TIME ZONE 'UTC' AS starts, weather, light FROM road_conditions ORDER BY observed_at, condition_id DESC
),
spans AS (
    SELECT *, lead(starts) OVER (ORDER BY starts) AS ends FROM moments
),
happened AS (
    SELECT crash_date + CAST(crash_time AS TIME) AS moment, injured FROM latest WHERE crash_date IS NOT NULL AND crash_time IS NOT NULL
),
per_span AS (
    SELECT s.starts, count(*) AS crashes, sum(coalesce(injured, 0)) AS injured
    FROM happened h ASOF JOIN spans s ON h.moment >= s.starts GROUP BY s.starts
)
SELECT weather, light, sum(epoch(ends - starts)) / 3600 AS hours, CAST(sum(coalesce(crashes, 0)) AS BIGINT) AS crashes,
       CAST(sum(coalesce(injured, 0)) AS BIGINT) AS injured, sum(coalesce(crashes, 0)) / (sum(epoch(ends - starts)) / 3600) AS crashes_per_hour
FROM spans LEFT JOIN per_span USING (starts) WHERE ends IS NOT NULL GROUP BY weather, light
