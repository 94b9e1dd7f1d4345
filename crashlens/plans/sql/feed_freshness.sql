-- Rows, arrival span and latest parseable crash date per raw feed.
SELECT 'crash_reports' AS table_name, (SELECT count(*) FROM crash_reports) AS rows,
       (SELECT min(landed_at) FROM crash_reports) AS first_landed, (SELECT max(landed_at) FROM crash_reports) AS last_landed,
       (SELECT max(crash_date) FROM crashes_all) AS last_crash_date
UNION ALL
SELECT 'vehicle_reports', (SELECT count(*) FROM vehicle_reports), (SELECT min(landed_at) FROM vehicle_reports),
       (SELECT max(landed_at) FROM vehicle_reports), (SELECT max(crash_date) FROM vehicles_all)
UNION ALL
SELECT 'person_reports', (SELECT count(*) FROM person_reports), (SELECT min(landed_at) FROM person_reports),
       (SELECT max(landed_at) FROM person_reports), (SELECT max(crash_date) FROM persons_all)
