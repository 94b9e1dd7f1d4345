-- Row count of each raw feed.
SELECT 'crash_reports' AS table_name, count(*) AS rows FROM crash_reports
UNION ALL
SELECT 'vehicle_reports' AS table_name, count(*) AS rows FROM vehicle_reports
UNION ALL
SELECT 'person_reports' AS table_name, count(*) AS rows FROM person_reports
