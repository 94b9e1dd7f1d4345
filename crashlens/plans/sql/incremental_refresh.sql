-- Current records per year, and whether rows landed since July 2023 changed a figure.
, runs AS (SELECT unnest([TIMESTAMPTZ '2023-07-01 00:00:00+00', TIMESTAMPTZ '9999-01-01 00:00:00+00']) AS until),
records AS (
    SELECT 'c' AS feed, collision_id AS id, year, injured, killed, landed_at FROM crashes_unfiltered
    UNION ALL
    SELECT 'v', unique_id, CASE WHEN regexp_full_match(crash_date, '\d{1,2}/\d{1,2}/\d{4}') THEN year(try_strptime(crash_date, '%m/%d/%Y'))
        WHEN regexp_full_match(crash_date, '\d{4}-\d{2}-\d{2}(T.*)?') THEN year(try_strptime(substr(crash_date, 1, 10), '%Y-%m-%d')) END, 0, 0, landed_at
    FROM vehicle_reports
    UNION ALL
    SELECT 'p', unique_id, CASE WHEN regexp_full_match(crash_date, '\d{1,2}/\d{1,2}/\d{4}') THEN year(try_strptime(crash_date, '%m/%d/%Y'))
        WHEN regexp_full_match(crash_date, '\d{4}-\d{2}-\d{2}(T.*)?') THEN year(try_strptime(substr(crash_date, 1, 10), '%Y-%m-%d')) END, 0, 0, landed_at
    FROM person_reports
),
latest AS (SELECT DISTINCT ON (until, feed, id) * FROM records JOIN runs ON landed_at < until ORDER BY until, feed, id, landed_at DESC),
figures AS (
    SELECT y.year, r.until, count(*) FILTER (feed = 'c') AS crashes, CAST(coalesce(sum(injured), 0) AS BIGINT) AS injured,
           CAST(coalesce(sum(killed), 0) AS BIGINT) AS killed, count(*) FILTER (feed = 'v') AS vehicles, count(*) FILTER (feed = 'p') AS persons
    FROM range(2012, 2024) y(year) CROSS JOIN runs r LEFT JOIN latest l ON l.year = y.year AND l.until = r.until GROUP BY ALL
)
SELECT CAST(a.year AS INTEGER) AS year, a.crashes, a.injured, a.killed, a.vehicles, a.persons,
       (a.crashes, a.injured, a.killed, a.vehicles, a.persons) <> (b.crashes, b.injured, b.killed, b.vehicles, b.persons) AS changed
FROM figures a JOIN figures b ON a.year = b.year AND a.until > b.until
