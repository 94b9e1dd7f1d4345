-- Crashes preceded by others within two hours and a short distance.
, latest AS (
    SELECT DISTINCT ON (collision_id) * FROM crashes_unfiltered ORDER BY collision_id, landed_at DESC
),
placed AS (
    SELECT collision_id, epoch(crash_date + CAST(crash_time AS TIME)) // 60 AS minute,
           TRY_CAST(lat_text AS DECIMAL(36, 32)) AS lat, TRY_CAST(lon_text AS DECIMAL(36, 32)) AS lon
    FROM latest WHERE year BETWEEN 2012 AND 2023 AND crash_time IS NOT NULL
),
used AS (
    SELECT * FROM placed WHERE lat BETWEEN 40.45 AND 41.0 AND lon BETWEEN -74.3 AND -73.65
)
SELECT b.collision_id, arg_min(a.collision_id, (b.minute - a.minute, a.collision_id)) AS primary_id,
       CAST(min(b.minute - a.minute) AS INTEGER) AS minutes_after, count(*) AS earlier_crashes
FROM used a JOIN used b ON b.minute - a.minute BETWEEN 1 AND 120 AND abs(a.lat - b.lat) <= 0.01 AND abs(a.lon - b.lon) <= 0.012
GROUP BY b.collision_id
