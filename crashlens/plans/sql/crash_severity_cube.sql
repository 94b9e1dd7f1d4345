-- Crash counts for all groupings of year, borough and severity.
SELECT year, borough, severity, CAST(grouping(year, borough, severity) AS INTEGER) AS grouping_id, count(*) AS crashes
FROM (SELECT year, borough, CASE WHEN coalesce(killed, 0) > 0 THEN 'fatal' WHEN coalesce(injured, 0) > 0 THEN 'injury' ELSE 'none' END AS severity
      FROM crashes)
GROUP BY CUBE (year, borough, severity)
